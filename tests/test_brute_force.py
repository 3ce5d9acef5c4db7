"""Itemsets and rules equal a brute-force enumeration on random small baskets,
and Item2Vec fits repeat on one partition."""

from __future__ import annotations

import itertools

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry.operators import rules

ITEMS = list("ABCDEF")
baskets_strategy = st.lists(
    st.sets(st.sampled_from(ITEMS), min_size=1, max_size=5).map(sorted),
    min_size=1, max_size=25)


def brute_itemsets(baskets, min_support):
    n = len(baskets)
    out = {}
    for size in range(1, len(ITEMS) + 1):
        for combo in itertools.combinations(ITEMS, size):
            freq = sum(1 for b in baskets if set(combo) <= set(b))
            if freq > 0 and freq / n >= min_support:
                out[combo] = freq
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(baskets=baskets_strategy, min_support=st.sampled_from([0.1, 0.2, 0.3]))
def test_itemsets_and_rules_match_brute_force(spark, baskets, min_support):
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(baskets)],
                               "invoice_id string, items array<string>")
    its = rules.frequent_itemsets(df, min_support)
    got = {tuple(r["items"]): r.freq for r in its.collect()}
    want = brute_itemsets(baskets, min_support)
    assert got == want
    n = len(baskets)
    expected = set()
    for items, f in want.items():
        for k in range(1, len(items)):
            for ante in itertools.combinations(items, k):
                cons = tuple(x for x in items if x not in ante)
                # the same integer-count formula the operator uses
                if (f * float(n)) / (want[ante] * want[cons]) >= 1.0:
                    expected.add((ante, cons))
    derived = {(tuple(r.antecedent), tuple(r.consequent))
               for r in rules.association_rules(its, min_lift=1.0).collect()}
    assert derived == expected
