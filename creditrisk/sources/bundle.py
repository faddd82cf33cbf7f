"""The scoring bundle: feature order with medians, clip limits, category dictionary and a
tree ensemble, stored as four Parquet tables plus a JSON manifest.

Features, clip limits and trees are as large as the model, whatever the data: they are loaded
once and inlined by the scoring jobs. The category dictionary grows with the book that it was
made from (every employment title is an entry), so it stays a table, which scoring joins.
"""

from __future__ import annotations

import datetime
import hashlib
import json
import math
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditrisk.sources.sinks import write_parquet
from creditrisk.sources.tables import read_table

BUNDLE_TABLES = ("bundle_features", "bundle_clip_limits", "bundle_categories", "bundle_trees")


class BundleError(RuntimeError):
    """A bundle is missing, incomplete or inconsistent."""


@dataclass
class CategoryShares:
    """The category dictionary of a bundle."""

    table: DataFrame  # feature, category, freq
    mode_share: dict  # feature -> share of its most frequent category, None without one


@dataclass
class Bundle:
    features: list  # feature names in model order
    medians: dict  # feature -> median
    clip_limits: dict  # feature -> (lower, upper)
    categories: CategoryShares
    trees: list  # dicts with the node columns
    manifest: dict = field(default_factory=dict)

    def position(self) -> dict:
        return {f: i for i, f in enumerate(self.features)}

    def identity(self) -> str:
        """A digest of all that scores depend on."""
        shares = self.categories.table.agg(F.bit_xor(F.xxhash64("feature", "category", "freq")), F.count(F.lit(1))).first()
        nodes = sorted(self.trees, key=lambda n: (n["tree_id"], n["node_id"]))
        model = [self.features, self.medians, self.clip_limits, nodes, self.categories.mode_share, list(shares)]
        return hashlib.sha256(json.dumps(model, sort_keys=True).encode()).hexdigest()


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def check_trees(nodes: list) -> None:
    """Raise ``BundleError`` when the tree nodes cannot be scored as they are."""
    problems = tree_problems(nodes)
    if problems:
        more = f" (and {len(problems) - 5} more)" if len(problems) > 5 else ""
        raise BundleError("bundle_trees is malformed: " + "; ".join(problems[:5]) + more)


def tree_problems(nodes: list) -> list:
    """Structural faults that would make scoring wrong: leaves without a value, splits
    without a threshold or a child, children that do not exist, trees without a root."""
    ids = {(int(n["tree_id"]), int(n["node_id"])) for n in nodes}
    problems = []
    for n in nodes:
        where = f"tree {n['tree_id']} node {n['node_id']}"
        if n["feature"] is None:
            if _missing(n["value"]):
                problems.append(f"{where}: leaf without value")
            continue
        if _missing(n["threshold"]) or _missing(n["left_child"]) or _missing(n["right_child"]):
            problems.append(f"{where}: incomplete split")
            continue
        for side in ("left_child", "right_child"):
            if (int(n["tree_id"]), int(n[side])) not in ids:
                problems.append(f"{where}: {side} missing")
    for tree in sorted({t for t, _ in ids}):
        if (tree, 0) not in ids:
            problems.append(f"tree {tree}: no root")
    return sorted(set(problems))


def bundle_table(spark: SparkSession, bundle_dir: str, name: str) -> DataFrame:
    try:
        return read_table(spark, bundle_dir, name)
    except AnalysisException as error:
        raise BundleError(f"bundle part {name} is missing under {bundle_dir}") from error


def load_categories(spark: SparkSession, bundle_dir: str) -> CategoryShares:
    """The category dictionary alone, for jobs that need no model."""
    table = bundle_table(spark, bundle_dir, "bundle_categories")
    modes = table.groupBy("feature").agg(F.max(F.when(F.col("is_mode"), F.col("freq"))).alias("share")).collect()
    if not modes:
        raise BundleError("bundle part bundle_categories is empty")
    return CategoryShares(table.select("feature", "category", "freq"), {r["feature"]: r["share"] for r in modes})


def load_bundle(spark: SparkSession, bundle_dir: str) -> Bundle:
    """Load a bundle once; raise when a part is missing or empty."""
    feats, clips, nodes = (bundle_table(spark, bundle_dir, name).collect() for name in ("bundle_features", "bundle_clip_limits", "bundle_trees"))
    for name, rows in (("bundle_features", feats), ("bundle_trees", nodes)):
        if not rows:
            raise BundleError(f"bundle part {name} is empty")
    feats = sorted(feats, key=lambda r: r["position"])
    try:
        manifest = json.loads(read_table(spark, bundle_dir, "manifest").first()["manifest"])
    except AnalysisException:  # a bundle from elsewhere may have none
        manifest = {}
    return Bundle(
        features=[r["feature"] for r in feats],
        medians={r["feature"]: r["median"] for r in feats},
        clip_limits={r["feature"]: (r["lower"], r["upper"]) for r in clips},
        categories=load_categories(spark, bundle_dir),
        trees=[r.asDict() for r in nodes],
        manifest=manifest,
    )


def save_bundle(
    spark: SparkSession,
    bundle_dir: str,
    features: DataFrame,
    clip_limits: DataFrame,
    categories: DataFrame,
    trees: DataFrame,
    manifest: dict,
) -> str:
    """Write the four tables and the manifest under ``bundle_dir``."""
    described = spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string")
    tables = zip((*BUNDLE_TABLES, "manifest"), (features, clip_limits, categories, trees, described), strict=True)
    for name, table in tables:
        write_parquet(table, f"{bundle_dir}/{name}.parquet")
    return bundle_dir


def publish_bundle(spark: SparkSession, registry: str, bundle_dir: str) -> None:
    """Make ``bundle_dir`` the bundle in force in ``registry``, a table of all bundles published.

    One row is added, so jobs that look it up meanwhile get either bundle whole, and publishing
    an earlier folder again goes back to it.
    """
    now = datetime.datetime.now(datetime.timezone.utc)
    write_parquet(spark.createDataFrame([(now, bundle_dir)], "published_at timestamp, folder string").coalesce(1), registry, mode="append")


def published_bundle(spark: SparkSession, registry: str) -> str:
    """The folder of the bundle published last."""
    try:
        folder = spark.read.parquet(registry).agg(F.max_by("folder", "published_at")).first()[0]
    except AnalysisException as error:
        raise BundleError(f"no bundle was published in {registry}") from error
    return folder


def integrity_violations(spark: SparkSession, bundle_dir: str, freq_tolerance: float = 1e-3) -> DataFrame:
    """Every violation of the bundle's consistency rules, one row each (table, problem, detail)."""
    schema = "table_name string, problem string, detail string"
    found = []
    frames = {}
    for name in BUNDLE_TABLES:
        try:
            frames[name] = read_table(spark, bundle_dir, name)
        except AnalysisException:
            found.append(spark.createDataFrame([(name, "missing_table", name)], schema))
    for name, df in frames.items():
        found.append(df.limit(1).groupBy().count().where("count = 0").select(F.lit(name).alias("table_name"), F.lit("empty_table").alias("problem"), F.lit(name).alias("detail")))

    feats = frames.get("bundle_features")
    if feats is not None:
        # The feature table is model state (a few dozen rows), so a window over all of it is cheap.
        k = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
        positions = feats.select("position", "feature").withColumn("_k", k)
        found.append(
            positions.where((F.col("position") < 0) | (F.col("position") >= F.col("_k"))).select(
                F.lit("bundle_features").alias("table_name"), F.lit("position_out_of_range").alias("problem"), F.col("feature").alias("detail")
            )
        )
        found.append(
            feats.groupBy("position").count().where("count > 1").select(
                F.lit("bundle_features").alias("table_name"), F.lit("duplicate_position").alias("problem"), F.col("position").cast("string").alias("detail")
            )
        )
        found.append(
            feats.groupBy("feature").count().where("count > 1").select(
                F.lit("bundle_features").alias("table_name"), F.lit("duplicate_feature").alias("problem"), F.col("feature").alias("detail")
            )
        )
    clips = frames.get("bundle_clip_limits")
    if clips is not None and feats is not None:
        found.append(
            clips.join(feats.select("feature"), "feature", "left_anti").select(
                F.lit("bundle_clip_limits").alias("table_name"), F.lit("unknown_feature").alias("problem"), F.col("feature").alias("detail")
            )
        )
        found.append(
            clips.where(~(F.col("lower") <= F.col("upper"))).select(
                F.lit("bundle_clip_limits").alias("table_name"), F.lit("lower_above_upper").alias("problem"), F.col("feature").alias("detail")
            )
        )
    cats = frames.get("bundle_categories")
    if cats is not None:
        per = cats.groupBy("feature").agg(F.count_if(F.col("is_mode")).alias("modes"), F.sum("freq").alias("total"))
        found.append(
            per.where(F.col("modes") != 1).select(
                F.lit("bundle_categories").alias("table_name"), F.lit("mode_count").alias("problem"), F.col("feature").alias("detail")
            )
        )
        found.append(
            per.where(F.abs(F.col("total") - 1.0) > freq_tolerance).select(
                F.lit("bundle_categories").alias("table_name"), F.lit("freq_sum").alias("problem"), F.col("feature").alias("detail")
            )
        )
    trees = frames.get("bundle_trees")
    if trees is not None:
        roots = trees.where(F.col("node_id") == 0).select("tree_id").distinct()
        found.append(
            trees.select("tree_id").distinct().join(roots, "tree_id", "left_anti").select(
                F.lit("bundle_trees").alias("table_name"), F.lit("missing_root").alias("problem"), F.concat(F.lit("tree "), F.col("tree_id").cast("string")).alias("detail")
            )
        )
        inner = trees.where(F.col("feature").isNotNull())
        node_key = F.concat(F.lit("tree "), F.col("tree_id").cast("string"), F.lit(" node "), F.col("node_id").cast("string"))
        if feats is not None:
            found.append(
                inner.join(feats.select("feature"), "feature", "left_anti").select(
                    F.lit("bundle_trees").alias("table_name"), F.lit("unknown_feature").alias("problem"), node_key.alias("detail")
                )
            )
        found.append(
            inner.where(F.col("threshold").isNull() | F.isnan(F.col("threshold")) | F.col("left_child").isNull() | F.col("right_child").isNull()).select(
                F.lit("bundle_trees").alias("table_name"), F.lit("incomplete_split").alias("problem"), node_key.alias("detail")
            )
        )
        ids = trees.select("tree_id", F.col("node_id").alias("child"))
        for side in ("left_child", "right_child"):
            refs = inner.where(F.col(side).isNotNull()).select("tree_id", "node_id", F.col(side).cast("int").alias("child"))
            found.append(
                refs.join(ids, ["tree_id", "child"], "left_anti").select(
                    F.lit("bundle_trees").alias("table_name"), F.lit(f"missing_{side}").alias("problem"), node_key.alias("detail")
                )
            )
        found.append(
            trees.where(F.col("feature").isNull() & (F.col("value").isNull() | F.isnan(F.col("value")))).select(
                F.lit("bundle_trees").alias("table_name"), F.lit("leaf_without_value").alias("problem"), node_key.alias("detail")
            )
        )
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
