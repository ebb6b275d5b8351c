"""The model dependency graph: topological ordering and selection of models to build."""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter


class DependencyError(ValueError):
    """The model declarations or selection are invalid. Raised before anything is written."""


@dataclass(frozen=True)
class ModelSelection:
    """Selects ``models`` (all if empty), and optionally those ``downstream`` or ``upstream``.

    ``depth`` limits the traversal depth. ``exclude`` removes only the listed models, not their
    ancestors or descendants.
    """

    models: Sequence[str] = ()
    downstream: bool = False
    upstream: bool = False
    depth: int | None = None
    exclude: Sequence[str] = ()


class DependencyGraph:
    """A DAG of models, built from (model name, inputs) pairs in any order.

    Duplicate names, cycles and inputs that are neither models nor ``sources`` raise an error.
    A model's level is 0 if it has no parent models, and otherwise its highest parent level plus 1.
    """

    def __init__(
        self, inputs: Sequence[tuple[str, Sequence[str]]], sources: Collection[str]
    ):
        name_counts = Counter(name for name, _ in inputs)
        _raise_if_any(
            "these models are declared twice",
            (name for name in name_counts if name_counts[name] > 1),
        )
        known_names = {*name_counts, *sources}
        _raise_if_any(
            "these inputs are neither a model nor a source",
            (
                f"{dep} (of {name})"
                for name, deps in inputs
                for dep in set(deps) - known_names
            ),
        )
        self._parents = {name: name_counts.keys() & set(deps) for name, deps in inputs}
        self._children: dict[str, set[str]] = {name: set() for name in name_counts}
        self.level: dict[str, int] = {}
        for name in _in_order(self._parents):
            self.level[name] = max(
                (self.level[p] + 1 for p in self._parents[name]), default=0
            )
            for parent in self._parents[name]:
                self._children[parent].add(name)

    def by_level(self) -> list[list[str]]:
        """Return sorted model names per level, from 0 up. Models within a level are independent."""
        levels = [[] for _ in set(self.level.values())]
        for name in sorted(self.level):
            levels[self.level[name]].append(name)
        return levels

    def selected(self, selection: ModelSelection) -> set[str]:
        """Return the selected model names. Raise ``DependencyError`` for unknown models."""
        _raise_if_any(
            "no such models", {*selection.models, *selection.exclude} - set(self.level)
        )
        requested = set(selection.models or self.level)
        depth = len(self.level) if selection.depth is None else selection.depth
        downstream = _reached(
            requested, self._children, depth if selection.downstream else 0
        )
        upstream = _reached(
            requested, self._parents, depth if selection.upstream else 0
        )
        return (downstream | upstream) - set(selection.exclude)

    def read_by(self, names: set[str], through: Collection[str]) -> set[str]:
        """Return the other models ``names`` depend on, directly or via models in ``through``."""
        subgraph = {name: self._parents[name] for name in {*names, *through}}
        return _reached(names, subgraph, len(self.level)) - names


def _raise_if_any(message: str, names: Iterable[str]) -> None:
    if joined_names := ", ".join(sorted(names)):
        raise DependencyError(f"{message}: {joined_names}")


def _in_order(parents: Mapping[str, set[str]]) -> list[str]:
    graph = {name: sorted(parents[name]) for name in sorted(parents)}
    try:
        return list(TopologicalSorter(graph).static_order())
    except CycleError as error:
        raise DependencyError(
            f"the models form a cycle: {' -> '.join(error.args[1])}"
        ) from None


def _reached(
    start_nodes: set[str], neighbours: Mapping[str, set[str]], max_depth: int
) -> set[str]:
    visited, frontier = set(start_nodes), start_nodes
    for _ in range(max_depth):
        frontier = {
            neighbour for name in frontier for neighbour in neighbours.get(name, ())
        } - visited
        visited |= frontier
    return visited
