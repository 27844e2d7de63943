import random
from collections import defaultdict
from itertools import pairwise

from loanmart.operators.linkage import find_connected_components, linked_borrowers
from loanmart.queries import reports
from loanmart.sources.small_tables import create_small_table
from tests.building import make_ledger_df, make_row
from tests.comparing import assert_same_rows, fetch_sql_rows


def groups_of(edges):
    """Map each node to its connected component by merging node sets one edge at a time."""
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return components


def test_linked_borrowers_match_reference_components(spark, tables):
    loan_customers_sql = """SELECT loan_id, customer_id FROM loan_ledger
                  WHERE loan_id <> '' AND customer_id <> ''"""
    customers_by_loan = defaultdict(set)
    loans_by_customer = defaultdict(set)
    for loan_id, customer in fetch_sql_rows(loan_customers_sql, tables):
        customers_by_loan[loan_id].add(customer)
        loans_by_customer[customer].add(loan_id)
    expected = [
        (
            customer,
            min(component),
            len(component),
            len(set().union(*map(loans_by_customer.get, component))),
        )
        for customer, component in groups_of(customers_by_loan.values()).items()
    ]
    assert_same_rows(reports.linked_borrowers(spark, tables).collect(), expected)


def test_null_or_empty_ids_do_not_link_borrowers(spark):
    pairs = [
        ("", "A"),
        ("", "B"),
        (None, "A"),
        (None, "B"),
        ("L1", "A"),
        ("L2", "B"),
        ("L2", ""),
    ]
    ledger_df = make_ledger_df(
        spark,
        [
            make_row(loan_id=loan_id, Customer_ID=customer)
            for loan_id, customer in pairs
        ],
    )
    assert sorted(linked_borrowers(ledger_df).collect()) == [
        ("A", "A", 1, 1),
        ("B", "B", 1, 1),
    ]


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(150)),
        *pairwise(rng.sample(range(200, 400), 200)),
        *((leaf, 650) for leaf in range(500, 800)),
        *((rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(220)),
    ]
    roots_df = find_connected_components(
        create_small_table(spark, edges, "a int, b int")
    )
    expected = [
        (node, min(component))
        for node, component in groups_of(edges).items()
        if node > min(component)
    ]
    assert_same_rows(roots_df.collect(), expected)
