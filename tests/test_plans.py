"""Physical plans: no Cartesian products where a join key exists, filters and
column pruning reach the parquet scan."""

from __future__ import annotations

from basketry.plans import evaluation, rules, similarity


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_suggestions_use_equi_joins(spark, sf001):
    plan = _plan(rules.rule_recommendations(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_metrics_avoid_nested_loops(spark, sf001):
    plan = _plan(evaluation.metrics_at_multiple_k(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_model_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(evaluation.recommendation_diversity(spark, sf001))
    scan = [line for line in plan.splitlines() if "recommendation_lists" in line][0]
    pushed = scan.split("PushedFilters: ")[1].split("]")[0]
    assert "EqualTo(model,item2vec)" in pushed and "LessThanOrEqual(rank,10)" in pushed
    assert "ReadSchema: struct<model:string,rank:int,item_id:string>" in scan


def test_neighbour_search_has_no_cartesian_product(spark, sf001):
    plan = _plan(similarity.batch_similarity(spark, sf001))
    assert "CartesianProduct" not in plan
