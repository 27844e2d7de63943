"""Connected components of borrowers linked by loans transferred between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from loanmart.operators.skew import with_salted_group_aggregates
from loanmart.sources.scratch import materialize


def linked_borrowers(ledger: DataFrame) -> DataFrame:
    """Return each borrower's group ID (the group's minimum customer ID) and group size.

    A loan's borrowers are linked to its minimum customer ID rather than pairwise, so edges never
    outnumber loan-borrower pairs. Only the few borrowers linked to another enter the iteration.
    """
    customer = col("Customer_ID")
    valid_rows = ledger.filter((col("loan_id") != "") & (customer != ""))
    loan_borrowers = materialize(
        valid_rows.select("loan_id", customer).distinct(), "holdings"
    )
    anchor = F.min(customer).alias("anchor")
    with_anchor = with_salted_group_aggregates(
        loan_borrowers, "loan_id", "Customer_ID", anchor
    )
    # Attribute each loan only to its minimum customer ID so it is counted once in its group.
    loan_count = count_if(customer == col("anchor")).alias("loans")
    edges = materialize(
        with_anchor.groupBy(customer, "anchor").agg(loan_count), "links"
    )

    roots = find_connected_components(edges.select(customer, "anchor")).toDF(
        "Customer_ID", "root"
    )
    members = (
        edges.groupBy(customer)
        .agg(F.sum("loans").alias("loans"))
        .join(roots, "Customer_ID", "left")
        .select(customer, coalesce("root", customer).alias("group_id"), "loans")
    )
    size_aggs = count("*").alias("group_customers"), F.sum("loans").alias("group_loans")
    with_sizes = with_salted_group_aggregates(
        members, "group_id", "Customer_ID", *size_aggs
    )
    return with_sizes.select(customer, "group_id", "group_customers", "group_loans")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node of an undirected graph to its component's root (minimum node).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never increases, and the number of iterations is
    logarithmic in path length.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = edges.filter(col("high") != col("low"))
    while True:
        edges = materialize(_small_star(_large_star(edges)), "edges")
        if _is_star_forest(edges):
            return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    node, neighbour = col("node"), col("other")
    with_min = with_salted_group_aggregates(
        _symmetrize_edges(edges), "node", "other", F.min(neighbour).alias("least")
    )
    larger_neighbours = with_min.filter(neighbour > node)
    return larger_neighbours.select(
        neighbour.alias("high"), least("least", node).alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    low, min_neighbour = col("low"), col("least")
    with_min = with_salted_group_aggregates(
        edges, "high", "low", F.min(low).alias("least")
    )
    new_high = when(low == min_neighbour, col("high")).otherwise(low)
    return with_min.select(
        new_high.alias("high"), min_neighbour.alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    not_converged = bool_or(col("other") < col("node")) & (count("*") > 1)
    return by_node.agg(not_converged.alias("unsettled")).filter("unsettled").isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("low", "high")).toDF("node", "other")
