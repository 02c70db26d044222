"""Classification tree for campaign success, and its nodes as a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.models.logit import complete_rows

TREE_FEATURES = ("emails_sent", "month1", "month2", "engaged_due_to_clicks", "list_int_id")


def fit_tree(features: DataFrame, cols: Sequence[str] = TREE_FEATURES, label: str = "success",
             max_depth: int = 30, max_bins: int = 1024, seed: int = 42) -> DecisionTreeClassificationModel:
    """Gini tree grown as deep as MLlib allows on the complete rows.

    ``max_bins`` bounds the candidate thresholds per feature; with fewer distinct
    values than bins every midpoint between consecutive values is a candidate.
    """
    rows = complete_rows(features, cols, label)
    assembled = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(
        rows.withColumn("_label", F.col(label).cast("double")))
    tree = DecisionTreeClassifier(featuresCol="_features", labelCol="_label", impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=1,
                                  minInfoGain=0.0, seed=seed)
    return tree.fit(assembled)


def tree_nodes(spark: SparkSession, model: DecisionTreeClassificationModel, feature_names: Sequence[str],
               saved_path: str) -> DataFrame:
    """The tree's nodes: split feature and threshold, impurity, counts, prediction and children.

    The model is saved to ``saved_path`` with MLlib's writer and its node table
    is read back with Spark; rows with a value ``<= threshold`` go left.  Leaves
    have NULL feature, threshold and children.
    """
    model.write().save(saved_path)
    nodes = spark.read.parquet(f"{saved_path}/data")
    if "nodeData" in nodes.columns:
        nodes = nodes.select("nodeData.*")
    names = F.array(*[F.lit(n) for n in feature_names])
    leaf = F.col("leftChild") < 0
    stats = F.col("impurityStats")
    counts = F.array(F.coalesce(F.element_at(stats, 1), F.lit(0.0)).cast("bigint"),
                     F.coalesce(F.try_element_at(stats, F.lit(2)), F.lit(0.0)).cast("bigint"))
    return nodes.select(
        F.col("id").cast("int").alias("node_id"),
        F.when(~leaf, F.element_at(names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(~leaf, F.element_at(F.col("split.leftCategoriesOrThreshold"), 1)).cast("double").alias("threshold"),
        F.col("impurity").cast("double").alias("impurity"),
        F.col("rawCount").cast("bigint").alias("n"),
        counts.alias("class_counts"),
        F.col("prediction").cast("int").alias("prediction"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right"))
