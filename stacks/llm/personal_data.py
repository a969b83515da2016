"""Personal data in texts: fixed formats, and identifiers found by their context.

E-mail and IP addresses, card and phone numbers have formats that are
checked outright.  They also serve as seeds: the words before them are
patterns, scored by how much of what follows them is known to be personal
data; what follows a trusted pattern becomes known in turn, and after some
rounds the patterns point out identifiers that no format covers.  Only words
around known data are gathered, never all pairs of neighbours of the corpus.
Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacks.session import materialize

#: Formats by kind.  Possessive repeats keep matching linear on long runs.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character that every match of the kind holds, to pass over texts quickly.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9 -]{14}", "phone": r"\+[0-9]"}
#: Name of the kind of identifiers found by context.
FOUND = "found"
#: A trusted pattern precedes at least this many different words, whatever the size of the corpus.
LEAST = 3
#: Tables of up to this many rows are sent to all executors to be joined with words.
SENT_ROWS = 300_000
#: Matches of the formats are ASCII; they are marked by moving them to a private range, which keeps their length.
PLAIN = "".join(map(chr, range(0x20, 0x7F)))
MARKED = "".join(chr(0x10E000 + ord(c)) for c in PLAIN)
MARK = r"[\x{10E020}-\x{10E07E}]"
WORD = r"\S++"


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "email":
        return F.lit(True)
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(8, 15)
    back = F.reverse(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(back, place, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    checksum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)


def _checked(kind: str):
    """The check of a kind for a match with its place."""
    return lambda m: _valid(kind, m["text"])


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(numbers: Column) -> Column:
    """Running sums of an array, in chunks so that long arrays take little copying."""
    width = 256
    none = F.array().cast("array<long>")
    start = F.struct(F.lit(0).cast("long").alias("sum"), none.alias("all"))

    def grow(state: Column, n: Column) -> Column:
        return F.struct((state["sum"] + n).alias("sum"), F.concat(state["all"], F.array(state["sum"] + n)).alias("all"))

    def starts(chunks: Column) -> Column:
        lasts = F.transform(chunks, lambda c: F.element_at(c, -1))
        return F.aggregate(lasts, start, lambda state, n: F.struct(
            (state["sum"] + n).alias("sum"), F.concat(state["all"], F.array(state["sum"])).alias("all")))["all"]

    def summed(n: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(n), F.lit(width))
        chunks = F.transform(places, lambda at: F.aggregate(F.slice(n, at, F.lit(width)), start, grow)["all"])
        return _let(chunks, lambda c: F.flatten(F.zip_with(c, starts(c), lambda part, before: F.transform(part, lambda x: x + before))))

    return _let(numbers, lambda n: F.when(F.size(n) > 0, summed(n)).otherwise(none))


def _pieces(text: Column, pattern: str) -> Column:
    """(gap, text) for each match and what precedes it; the last gap has no match."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("text"))


def _located(text: Column, pattern: str, sign: str) -> Column:
    """An array of (text, gap, start, end) for the matches of ``pattern``."""

    def place(p: Column, end: Column) -> Column:
        return F.struct(p["text"].alias("text"), p["gap"].alias("gap"), (end - F.length(p["text"])).alias("start"), end.alias("end"))

    def placed(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda p: (F.length(p["gap"]) + F.coalesce(F.length(p["text"]), F.lit(0))).cast("long"))
        return F.filter(F.zip_with(pieces, _running(lengths), place), lambda m: m["text"].isNotNull())

    none = F.array().cast("array<struct<text:string,gap:string,start:bigint,end:bigint>>")
    return F.when(text.rlike(sign), _let(_pieces(text, pattern), placed)).otherwise(none)


def find_personal_data(docs: DataFrame, rounds: int = 3, trust: float = 0.8) -> DataFrame:
    """Return ``docs`` with an array column for each kind and one for identifiers found by context.

    The columns ``email``, ``ip``, ``card``, ``phone`` and ``found`` hold
    (text, gap, start, end) with positions in code points, the end exclusive;
    columns of these names are replaced.  A null text counts as empty and has
    no spans.  Spans of ``found`` never overlap the others.
    """
    spans = _with_spans(docs, rounds, trust).withColumn("text", _text())
    return spans.withColumns({kind: F.col("_spans")[kind] for kind in FORMATS} | {FOUND: F.col("_found")}).drop("_spans", "_found")


def redact(docs: DataFrame, rounds: int = 3, trust: float = 0.8) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    All that ``find_personal_data`` reports is replaced; spans that overlap
    become one tag.  A text without personal data, and a null one, stays as
    it is.
    """
    spans = _with_spans(docs, rounds, trust)
    places = [_places(F.col("_spans")[kind], f"[{kind.upper()}]") for kind in FORMATS]
    clean = _replaced(F.col("text"), F.concat(*places, _places(F.col("_found"), "[IDENTIFIER]")), lambda part, tag: tag)
    return spans.withColumn("text", clean).select(docs.columns)


def trusted_contexts(docs: DataFrame, rounds: int = 3, trust: float = 0.8) -> DataFrame:
    """The contexts that precede personal data at least ``trust`` of the time, as (context, score)."""
    return _learn(_marked(docs), rounds, trust)[0]


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _with_formats(docs: DataFrame) -> DataFrame:
    """``docs`` with the checked matches of each format in ``_spans``."""
    found = {kind: F.filter(_located(_text(), pattern, SIGNS[kind]), _checked(kind)) for kind, pattern in FORMATS.items()}
    return docs.withColumn("_spans", F.struct(*(spans.alias(kind) for kind, spans in found.items())))


def _with_spans(docs: DataFrame, rounds: int, trust: float) -> DataFrame:
    """``docs`` with ``_spans`` by format and the spans found by context in ``_found``."""
    marked = _marked(docs)
    trusted, common = _learn(marked, rounds, trust)
    key = {"_hash": F.xxhash64(_text()), "_check": F.hash(_text())}
    words = marked.select(F.explode_outer(_words(F.col("_marked"))).alias("w"), *(F.col(k) for k in key)).select("w.*", *key)
    hits = words.where("context <> '' and not seed").join(_sent(trusted), "context", "left_semi").join(_sent(common), "value", "left_anti")
    hits = materialize(hits.groupBy(*key).agg(F.array_sort(F.collect_set("place")).alias("_hits")))
    frame = _with_formats(docs).withColumns(key).join(_sent(hits), [*key], "left")
    located = _let(_located(_marked_text(), WORD, WORD), lambda all_words: F.transform("_hits", lambda place: F.get(all_words, place)))
    none = F.array().cast("array<struct<text:string,gap:string,start:bigint,end:bigint>>")
    return frame.withColumn("_found", F.when(F.col("_hits").isNotNull(), located).otherwise(none)).drop(*key, "_hits")


def _sent(table: DataFrame) -> DataFrame:
    """A written table, sent to all executors for a join unless it is large."""
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def _places(spans: Column, tag: str) -> Column:
    """Spans as (start, end below zero, tag), which sorts longer ones first."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), F.lit(tag).alias("tag")))


def _replaced(text: Column, places: Column, put) -> Column:
    """``text`` with ``put(part, tag)`` for each of the places; what an earlier place covers is not put again."""
    none = F.array().cast("array<struct<since:bigint,start:bigint,end:bigint,tag:string>>")
    first = F.struct(F.lit(0).cast("long").alias("at"), none.alias("all"))

    def cut(state: Column, place: Column) -> Column:
        at, end = state["at"], -place["back"]
        tag = F.when(place["start"] >= at, place["tag"]).otherwise("")
        part = F.struct(at.alias("since"), F.greatest(place["start"], at).alias("start"), end.alias("end"), tag.alias("tag"))
        return F.when(end > at, F.struct(end.alias("at"), F.concat(state["all"], F.array(part)).alias("all"))).otherwise(state)

    def rebuilt(chars: Column, cuts: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, (start + 1).cast("int"), (end - start).cast("int")), "")

        parts = F.transform(cuts["all"], lambda c: F.concat(part(c["since"], c["start"]), put(part(c["start"], c["end"]), c["tag"])))
        return F.concat(F.array_join(parts, ""), part(cuts["at"], F.size(chars).cast("long")))

    def whole(found: Column) -> Column:
        cuts = F.aggregate(F.array_sort(found), first, cut)
        return F.when(F.size(found) > 0, _let(F.split(text, ""), lambda chars: _let(cuts, lambda c: rebuilt(chars, c)))).otherwise(text)

    return _let(places, whole)


def _marked_text() -> Column:
    """The text with all matches of the formats marked."""
    places = F.concat(*(_places(F.col("_spans")[kind], kind) for kind in FORMATS))
    return _replaced(_text(), places, lambda part, tag: F.translate(part, PLAIN, MARKED))


def _marked(docs: DataFrame) -> DataFrame:
    """Marked texts with the keys of their originals."""
    return _with_formats(docs.select("text")).select(
        _marked_text().alias("_marked"), F.xxhash64(_text()).alias("_hash"), F.hash(_text()).alias("_check"))


def _words(marked: Column) -> Column:
    """Each word with its place and context: up to two words before it, in lower case, back to one with a digit or mark."""

    def listed(words: Column, plain: Column) -> Column:
        def word(w: Column, place: Column) -> Column:
            last, odd = F.get(plain, place - 1), F.get(plain, place).isNull()
            context = F.when(last.isNull(), "").otherwise(F.concat_ws(" ", F.get(plain, place - 2), last))
            seed = odd & w.rlike(MARK)
            return F.struct(place.alias("place"), context.alias("context"), F.xxhash64(w).alias("value"), seed.alias("seed"), odd.alias("odd"))

        return F.transform(words, word)

    def lowered(words: Column) -> Column:
        plain = F.transform(words, lambda w: F.when(~w.rlike(rf"[0-9]|{MARK}"), F.lower(w)))
        return _let(plain, lambda p: listed(words, p))

    return _let(F.regexp_extract_all(marked, F.lit(WORD), F.lit(0)), lowered)


def _promising(near: DataFrame, trust: float) -> DataFrame:
    """The contexts of ``near`` that may turn out to be trusted.

    Besides known words, ``near`` lists all words of the texts that hold a seed.
    Where too many of those are unknown, no other text can make up for it, so
    the context need not be followed through the corpus.
    """
    different = near.groupBy("context", "value").agg(F.max("known").alias("known"))
    counts = different.groupBy("context").agg(F.count_if("known").alias("known"), F.count("*").alias("all"))
    return counts.where((F.col("known") >= trust * LEAST) & (F.col("known") >= trust * F.col("all"))).select("context")


def _learn(marked: DataFrame, rounds: int, trust: float) -> tuple[DataFrame, DataFrame]:
    """The trusted contexts, and the words after them that are too common to identify anyone.

    Each round scores a context by the mean confidence of the different words
    after it, and a word by its best trusted context.  A word without a digit
    counts only if at least half of its contexts are trusted.
    """

    def words(text: Column) -> DataFrame:
        return marked.select(F.explode_outer(_words(text)).alias("w")).select("w.*").where("context <> ''")

    text = F.col("_marked")
    seen = materialize(words(F.when(text.rlike(MARK), text)).groupBy("context", "value").agg(F.max("seed").alias("known")))
    seeds = materialize(seen.where("known").select("context", "value"))
    known = seeds.select("value").distinct().withColumn("confidence", F.lit(1.0))
    near, edges, before = seen, None, 0
    trusted, common = seeds.select("context", F.lit(0.0).alias("score")).limit(0), seeds.select("value").limit(0)
    for _ in range(rounds):
        patterns = _promising(near, trust)
        if edges is not None:
            patterns = patterns.join(edges.select("context").distinct(), "context", "left_anti")
        patterns = materialize(patterns)
        if patterns.count():
            after = words(text).join(_sent(patterns), "context", "left_semi").groupBy("context", "value").agg(F.max("seed").alias("seed"), F.max("odd").alias("odd"))
            edges = materialize(after if edges is None else edges.unionByName(after))
        if edges is None:
            break
        scores = edges.join(known, "value", "left").groupBy("context").agg(F.avg(F.coalesce("confidence", F.lit(0.0))).alias("score"), F.count("*").alias("n"))
        trusted = materialize(scores.where((F.col("n") >= LEAST) & (F.col("score") >= trust)).select("context", "score"))
        if trusted.count() == before:
            break
        before = trusted.count()
        learned = materialize(edges.where("not seed").join(trusted, "context").groupBy("value").agg(
            F.max("score").alias("confidence"), F.max("odd").alias("odd"), F.count("*").alias("good")))
        if not learned.count():
            break
        around = materialize(words(text).join(_sent(learned.select("value")), "value", "left_semi").select("context", "value").distinct())
        rated = learned.join(around.groupBy("value").count(), "value")
        common = materialize(rated.where("not odd and 2 * good < count").select("value"))
        learned = learned.join(common, "value", "left_anti")
        known = materialize(seeds.select("value").distinct().withColumn("confidence", F.lit(1.0)).unionByName(learned.select("value", "confidence")))
        near = seen.unionByName(around.join(common, "value", "left_anti").withColumn("known", F.lit(True)))
    return trusted, common
