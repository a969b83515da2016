"""Plan building blocks shared by operators: size checks, id allocation, keyed folds."""
