"""Graph reports: people across devices, and page importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.operators.graph import connected_components, weighted_pagerank
from clickfold.operators.pivot import pivot_params
from clickfold.plans.fact import build_session_attribution
from clickfold.plans.sessions import build_page_transitions
from clickfold.schemas import FACT_PARAMS
from clickfold.sources.tables import read_web_events


def build_identity_components(events: DataFrame) -> DataFrame:
    """Visitors and login ids joined by shared events, grouped into components."""
    edges = (
        events.where(F.col("user_pseudo_id").isNotNull() & F.col("user_id_param").isNotNull())
        .select(F.col("user_pseudo_id").alias("visitor"), F.col("user_id_param").alias("login"))
        .distinct()
    )
    # Visitors sort before logins, so that a component is named by its least visitor.
    keyed = edges.select(
        F.concat(F.lit("a"), "visitor").alias("visitor"), F.concat(F.lit("b"), "login").alias("login")
    )
    found = connected_components(keyed, "visitor", "login")
    nodes = found.select(
        F.when(F.col("node").startswith("a"), "visitor").otherwise("login").alias("node_type"),
        F.substring("node", 2, 1 << 30).alias("node_id"),
        F.substring("component", 2, 1 << 30).alias("component"),
    )
    sizes = nodes.groupBy("component").agg(
        F.count_if(F.col("node_type") == "visitor").alias("visitors"),
        F.count_if(F.col("node_type") == "login").alias("logins"),
    )
    return nodes.join(sizes, "component").select(
        "node_type", "node_id", F.col("component").alias("component_id"), "visitors", "logins"
    )


def build_page_navigation_rank(transitions: DataFrame) -> DataFrame:
    ranks = weighted_pagerank(
        transitions.select(
            F.col("from_page").alias("src"), F.col("to_page").alias("dst"), F.col("transitions").alias("weight")
        )
    )
    ins = transitions.groupBy(F.col("to_page").alias("node")).agg(F.sum("transitions").alias("in_transitions"))
    outs = transitions.groupBy(F.col("from_page").alias("node")).agg(
        F.sum("transitions").alias("out_transitions")
    )
    return (
        ranks.join(ins, "node", "left")
        .join(outs, "node", "left")
        .select(
            F.col("node").alias("page_url_clean"),
            "rank",
            F.coalesce("in_transitions", F.lit(0)).cast("long").alias("in_transitions"),
            F.coalesce("out_transitions", F.lit(0)).cast("long").alias("out_transitions"),
        )
    )


# ---- jobs over a folder of tables ------------------------------------------


def identity_components(spark: SparkSession, root: str) -> DataFrame:
    return build_identity_components(pivot_params(read_web_events(spark, root), FACT_PARAMS))


def page_navigation_rank(spark: SparkSession, root: str) -> DataFrame:
    events = pivot_params(read_web_events(spark, root), FACT_PARAMS)
    return build_page_navigation_rank(build_page_transitions(build_session_attribution(events)))
