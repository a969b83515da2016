"""Connected components of links between documents or vectors."""

from stacks.plans.components import connected_components

__all__ = ["connected_components"]
