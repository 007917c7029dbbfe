"""Model registry backed by an append-only Parquet table with one row per entry.

Storing a model appends a row with the next version. Setting an alias appends the same version again
with that alias, and an alias resolves to its latest entry. An exported model is a single-row table.
The models' category tables are stored next to the registry table, in the ``model_categories`` folder.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.models import (
    Bin,
    CategoryRate,
    Feature,
    IsotonicMap,
    Model,
    Node,
    Scorecard,
    SigmoidMap,
    TreeEnsemble,
)
from riskloom.sources.dictionaries import CategoryTable
from riskloom.sources.small_tables import collect_small, create_local_df
from riskloom.sources.storage import exists, join_path
from riskloom.sources.tables import table_path

REGISTRY_TABLE = "model_registry"
CATEGORY_FOLDER = "model_categories"
CHAMPION = "champion"
CHALLENGER = "challenger"

MAX_MODEL_PARTS_PER_BATCH = 200_000

# Columns from `sigmoid` onward are optional: they may be missing from a registry written by another tool.
ENTRY_SCHEMA = """
    model_version string, model_alias string, flavor string, intercept double,
    features array<struct<name string, label string, coef double, mean_woe double>>,
    nodes array<struct<tree_no int, node_no int, feature string, threshold double, categories array<string>,
                       null_left boolean, left_no int, right_no int, leaf_value double, cover bigint>>,
    bins array<struct<feature string, bin_no int, low double, high double, categories array<string>,
                      woe double>>,
    calibrator array<struct<raw_pd double, calibrated_pd double>>,
    sigmoid struct<slope double, intercept double>,
    category_rates array<struct<feature string, category string, rate double>>,
    category_table struct<name string, sizes map<string, bigint>>,
    model_name string, params string, metrics string, entry_no bigint
"""


class ModelNotFoundError(LookupError):
    """Raised when no stored model matches the given alias or version."""


def _serialize_model(model: Model, entry_no: int) -> tuple:
    def to_dicts(field: str) -> list[dict]:
        return [item._asdict() for item in getattr(model, field, ())]

    calibrator = model.calibrator
    table = model.category_table
    return (
        model.version,
        model.alias,
        model.flavor,
        model.intercept,
        to_dicts("features"),
        to_dicts("nodes"),
        to_dicts("bins"),
        list(calibrator.knots) if isinstance(calibrator, IsotonicMap) else [],
        vars(calibrator) if isinstance(calibrator, SigmoidMap) else None,
        to_dicts("category_rates"),
        table and {"name": table.name, "sizes": list(table.sizes.items())},
        model.name,
        json.dumps(model.params),
        json.dumps(model.metrics),
        entry_no,
    )


def _deserialize_model(entry: Row, category_folder: str) -> Model:
    table = entry["category_table"]
    knots = [(knot["raw_pd"], knot["calibrated_pd"]) for knot in entry["calibrator"]]
    common_args = {
        "features": [Feature(**feature) for feature in entry["features"]],
        "intercept": entry["intercept"],
        "calibrator": (
            IsotonicMap(knots)
            if knots
            else entry["sigmoid"] and SigmoidMap(**entry["sigmoid"])
        ),
        "category_table": table
        and CategoryTable(table["name"], dict(table["sizes"]), category_folder),
        "name": entry["model_name"],
        "version": entry["model_version"],
        "alias": entry["model_alias"],
        "params": json.loads(entry["params"] or "{}"),
        "metrics": json.loads(entry["metrics"] or "{}"),
    }
    if entry["flavor"] == Scorecard.flavor:
        return Scorecard(
            **common_args, bins=[Bin(**record) for record in entry["bins"]]
        )
    if entry["flavor"] == TreeEnsemble.flavor:
        rates = [CategoryRate(**record) for record in entry["category_rates"] or ()]
        return TreeEnsemble(
            **common_args,
            nodes=[Node(**record) for record in entry["nodes"]],
            category_rates=rates,
        )
    raise ValueError(
        f"Model version {entry['model_version']} has the unknown flavor {entry['flavor']!r}."
    )


class ModelRegistry:
    """The table ``model_registry.parquet`` in ``folder``. One process at a time may write to it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = table_path(folder, REGISTRY_TABLE)
        self.category_folder = join_path(folder, CATEGORY_FOLDER)

    def _entries(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return create_local_df(self.spark, [], ENTRY_SCHEMA)
        return self.spark.read.schema(ENTRY_SCHEMA).parquet(self.path)

    def load(self, alias: str = CHAMPION, *, version: str | None = None) -> Model:
        """Load a model by ``alias``, or by ``version`` if one is given."""
        column, value = (
            ("model_alias", alias) if version is None else ("model_version", version)
        )
        latest = (
            self._entries()
            .filter(F.col(column) == value)
            .orderBy(F.desc("entry_no"))
            .limit(1)
        )
        for entry in collect_small(latest, "models"):
            return _deserialize_model(entry, self.category_folder)
        raise ModelNotFoundError(
            f"There is no model with {column} {value!r} in {self.path}."
        )

    def load_in_groups(
        self, max_parts: int = MAX_MODEL_PARTS_PER_BATCH
    ) -> Iterator[list[Model]]:
        """Yield every stored version with its current alias, in batches of about ``max_parts`` nodes and bins."""
        n_parts = sum(
            F.coalesce(F.array_size(name), F.lit(0))
            for name in ("features", "nodes", "bins", "category_rates")
        )
        entry_no = F.coalesce("entry_no", F.lit(0))
        metadata = self._entries().select(
            entry_no.alias("entry_no"), "model_version", "model_alias", n_parts
        )
        entries = sorted(
            collect_small(metadata, "registry entries"),
            key=lambda entry: entry["entry_no"],
        )
        version_by_alias = {alias: version for _, version, alias, _ in entries if alias}
        aliases = {version: alias for alias, version in version_by_alias.items()}
        latest = {version: (number, size) for number, version, _, size in entries}

        batches = defaultdict(list)
        for version, cumulative_size in zip(
            latest, accumulate(size for _, size in latest.values()), strict=True
        ):
            batches[cumulative_size // max_parts].append(version)
        for versions in batches.values():
            in_batch = F.col("model_version").isin(versions) & entry_no.isin(
                [latest[version][0] for version in versions]
            )
            rows = {
                entry["model_version"]: entry
                for entry in collect_small(self._entries().filter(in_batch), "models")
            }
            yield [
                replace(
                    _deserialize_model(rows[v], self.category_folder),
                    alias=aliases.get(v),
                )
                for v in versions
            ]

    def load_all(self) -> list[Model]:
        """Load all models from ``load_in_groups`` into one list. Use only when the registry is known to be small."""
        return [model for batch in self.load_in_groups() for model in batch]

    def store(self, models: Sequence[Model]) -> list[Model]:
        """Append the models in one atomic write, assigning the next available versions to unversioned models."""
        max_values = (
            self._entries()
            .agg(F.max(F.col("model_version").try_cast("bigint")), F.max("entry_no"))
            .first()
        )
        last_version, last_entry = (value or 0 for value in max_values)
        stored = []
        for model in models:
            last_version += model.version is None
            table = model.category_table and model.category_table.copy_to(
                self.spark, self.category_folder
            )
            stored.append(
                replace(
                    model,
                    version=model.version or str(last_version),
                    category_table=table,
                )
            )
        entries = [
            _serialize_model(model, entry_no)
            for entry_no, model in enumerate(stored, start=last_entry + 1)
        ]
        create_local_df(self.spark, entries, ENTRY_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)
        return stored

    def set_alias(self, version: str, alias: str = CHAMPION) -> Model:
        """Point ``alias`` at a stored version. To roll back, point it at the previous version."""
        return self.store([replace(self.load(version=version), alias=alias)])[0]

    def export(self, folder: str, alias: str = CHAMPION) -> Model:
        """Export the model with ``alias``, including its calibrator, to a standalone folder for scoring."""
        return ModelRegistry(self.spark, folder).store([self.load(alias)])[0]
