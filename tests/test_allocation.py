"""Tests for FIFO allocation against a row-by-row, queue-based reference implementation."""

import random
from collections import defaultdict, deque

from starloom.operators.allocation import allocate_fifo
from starloom.reports.returns import match_returns
from tests.support import sort_rows, collect_sorted_rows, table


def allocate_fifo_reference(transactions):
    queues, allocations = defaultdict(deque), []
    for account, seq, amount in transactions:
        queue = deque() if account is None else queues[account]
        if amount and amount > 0:
            queue.append([seq, amount])
        remaining = -min(amount or 0, 0)
        while remaining and queue:
            units = min(remaining, queue[0][1])
            allocations.append((seq, queue[0][0], units))
            remaining, queue[0][1] = remaining - units, queue[0][1] - units
            if not queue[0][1]:
                queue.popleft()
        if remaining:
            allocations.append((seq, None, remaining))
    return sort_rows(allocations)


def test_fifo_matches_reference_with_skewed_account_and_large_amounts(either_session):
    rng = random.Random(3)
    accounts = ["busy"] * 30 + [None, *"abcdefgh"]
    amounts = [None, *range(-6, 6)]
    transactions = [
        (rng.choice(accounts), seq, rng.choice(amounts)) for seq in range(900)
    ]
    transactions += [
        ("huge", 900 + seq, sign * (2**63 - 1 - seq))
        for seq, sign in enumerate([1, 1, 1, -1, -1])
    ]
    df = table(either_session, "account string, number long, amount long", transactions)
    result_df = allocate_fifo(df, ["account"], ["number"], "amount")
    assert collect_sorted_rows(
        result_df, "withdrawal.number", "receipt.number", "units"
    ) == allocate_fifo_reference(transactions)


def test_returns_match_only_prior_sales_oldest_first(spark):
    lines = [
        (1, "C", "P", "1-5-2022", 2),
        (2, "C", "P", "01-01-2022", 3),
        (3, "C", "P", "1-11-2022", -4),
        (4, "C", "P", "1-11-2022", -3),
        (5, "C", "P", "1-11-2022", 9),
        (6, "C", "P", "2-30-2022", -1),
        (7, "C", "p", "3-1-2022", -1),
    ]
    df = table(
        spark,
        "row_id long, customer_id string, product_id string, order_date string, quantity long",
        lines,
    )
    matched = [(3, 1, 1, 6), (3, 2, 3, 10), (4, 1, 1, 6)]
    unmatched = [(4, None, 2, None), (6, None, 1, None), (7, None, 1, None)]
    assert collect_sorted_rows(match_returns(df)) == sort_rows(matched + unmatched)
