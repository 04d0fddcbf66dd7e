"""Connected components of a graph given as an edge list.

Every vertex carries a label, at first its own id; labels only get smaller until each equals
the smallest id in its component. In a round, a vertex learns the smallest label of the labels
of its neighbours. It takes it itself and also gives it to the vertex that its current label
names, so that whole groups move together; following labels of labels shortens chains. Chains of
thousands of vertices settle in a few rounds, and rounds go on until nothing changes.

Offers are grouped minima, combined before the shuffle, so a vertex with very many edges is
cheap. Each round's labels are checkpointed to the shared folder, which cuts the lineage and
survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.session import shared_dir


def _round(edges: DataFrame, labels: DataFrame) -> DataFrame:
    parents = labels.select(F.col("node").alias("label"), F.col("label").alias("top"))
    climbed = labels.join(parents, "label")
    offers = edges.join(climbed.select(F.col("node").alias("b"), "top"), "b") \
        .groupBy(F.col("a").alias("node")).agg(F.min("top").alias("offer"))
    known = climbed.join(offers, "node").select("node", "label", F.least("top", "offer").alias("best"))
    given = known.select("node", F.col("best").alias("label")) \
        .unionByName(known.select(F.col("label").alias("node"), F.col("best").alias("label")))
    return given.groupBy("node").agg(F.min("label").alias("label"))


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, label`` for each vertex of the undirected edges ``a, b``: the smallest id it can reach.

    Edges with a NULL end are left out; a vertex without any edge needs an edge to itself.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        .distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")) \
        .select("node", F.least("node", "label").alias("label")).checkpoint()
    state = None
    while True:
        # labels only ever fall, so an unchanged digest of all of them means that they have settled
        now = labels.agg(F.bit_xor(F.xxhash64("node", "label")), F.count("*")).first()
        if now == state:
            return labels
        state, labels = now, _round(both, labels).checkpoint()


def connected_components(memberships: DataFrame) -> DataFrame:
    """``user_id, component, component_size`` for every user with a membership.

    Users and conversations are both vertices, linked by the memberships, instead of expanding
    each conversation into all pairs of its members. Users sort first, so that a component is
    named by its smallest user id.
    """
    edges = memberships.select(F.concat(F.lit("0"), "user_id").alias("a"),
                               F.concat(F.lit("1"), "conversation_id").alias("b"))
    labels = component_labels(edges).where(F.col("node").startswith("0")) \
        .select(F.substring("node", 2, 1 << 30).alias("user_id"), F.substring("label", 2, 1 << 30).alias("component"))
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select("user_id", "component", "component_size")
