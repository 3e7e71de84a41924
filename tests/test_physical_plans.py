"""Test physical plan properties that matter at scale but are not visible in small-data results."""

import re
from functools import partial

import numpy as np
import pytest

from seqforge.model.candidates import l2_normalize
from seqforge.plans.catalog import QUERIES
from seqforge.plans.inputs import load_stored_dictionary
from tests.support import NO_BROADCAST_CONF, settings

LAZY_QUERIES = [
    "cache_storage_summary",
    "dropped_cells",
    "epoch_phase_costs",
    "epoch_resource_usage",
    "epoch_utilization",
    "executor_failures",
    "heap_growth",
    "parameter_average",
    "stage_skew",
]


def get_physical_plan(spark, tables, query_name, capsys):
    df = QUERIES[query_name](spark, tables)
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_cluster_routing_has_high_nearest_token_recall(spark, small_tables):
    predictions = (
        QUERIES["mlp_predict"](spark, small_tables).orderBy("seq_id", "pos").toPandas()
    )
    vectors = load_stored_dictionary(spark, small_tables).shared_matrix.value["vectors"]
    queries = l2_normalize(np.stack(predictions.prediction))
    unit_vectors = l2_normalize(vectors).T
    max_similarity = np.concatenate(
        [(chunk @ unit_vectors).max(axis=1) for chunk in np.array_split(queries, 20)]
    )
    with settings(spark, NO_BROADCAST_CONF):
        decoded = QUERIES["approx_next_token_decode"](spark, small_tables).toPandas()
    similarity_gap = (
        max_similarity - decoded.sort_values(["seq_id", "pos"]).similarity.to_numpy()
    )
    assert (
        np.abs(similarity_gap) < 1e-6
    ).mean() >= 0.95 and 0 <= similarity_gap.mean() + 1e-12 <= 0.005


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_tables, name, capsys
):
    plan = get_physical_plan(spark, small_tables, name, capsys)
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_scoring_sends_ids_instead_of_vectors_to_python_workers(
    spark, small_tables, capsys
):
    plan = get_physical_plan(spark, small_tables, "mlp_predict", capsys)
    assert "MapInArrow" in plan and "embedding" not in plan
