"""Configurable modelling conventions that the lineage audits validate against."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER_LAYER = "other"

# Default name prefixes and folders for the standard modelling layers.
_PREFIXES = {
    "staging": ["stg_"],
    "intermediate": ["int_"],
    "marts": ["dim_", "fct_"],
    OTHER_LAYER: ["rpt_"],
}
_FOLDERS = {"staging": "staging", "intermediate": "intermediate", "marts": "marts"}


@dataclass(frozen=True)
class Conventions:
    """Allowed name ``prefixes`` and folder per layer. Unmatched resources default to ``other``.

    A resource is flagged if it has at least ``fanout_leaves`` leaf models as direct children. A
    view chain is flagged if it has at least ``chain_links`` links.
    """

    prefixes: Mapping[str, Sequence[str]] = field(default_factory=_PREFIXES.copy)
    folders: Mapping[str, str] = field(default_factory=_FOLDERS.copy)
    fanout_leaves: int = 3
    chain_links: int = 5

    @property
    def layers(self) -> list[str]:
        """The names of all layers."""
        return list(dict.fromkeys([*self.prefixes, *self.folders, OTHER_LAYER]))

    def layer_by_prefix(self, prefix: Column) -> Column:
        """Return the first layer that allows the prefix, or null."""
        cases = (
            F.when(prefix.isin(list(allowed)), layer)
            for layer, allowed in self.prefixes.items()
        )
        return F.coalesce(*cases, F.lit(None))

    def layer_by_folder(self, directory: Column) -> Column:
        """Return the layer whose folder is deepest in the path (by first occurrence), or null."""
        positions = [
            F.struct(F.lit(0).alias("at"), F.lit(None).cast("string").alias("layer"))
        ]
        for layer, folder in self.folders.items():
            positions.append(
                F.struct(
                    F.instr(directory, folder).alias("at"), F.lit(layer).alias("layer")
                )
            )
        deepest_match = F.array_max(F.array(*positions))
        return F.when(deepest_match["at"] > 0, deepest_match["layer"])

    def prefixes_of(self, layer: Column) -> Column:
        """Return the layer's allowed prefixes in ascending order."""
        cases = (
            F.when(layer == name, F.lit(sorted(allowed)))
            for name, allowed in self.prefixes.items()
        )
        return F.coalesce(*cases, F.array().cast("array<string>"))

    def folder_of(self, layer: Column) -> Column:
        """Return the layer's folder, or null if it has none."""
        cases = (F.when(layer == name, folder) for name, folder in self.folders.items())
        return F.coalesce(*cases, F.lit(None))


DEFAULT_CONVENTIONS = Conventions()
