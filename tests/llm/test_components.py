import random

import pytest

from jobtide.llm.components import connected_components
from jobtide.llm.staging import StagingArea, temporary_staging
from jobtide.sources.storage import SharedPath
from tests.llm.support import reference_connected_components


def test_connected_components_handles_chains_stars_and_self_loops_across_batches(
    spark, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    rng = random.Random(2)
    shuffled = rng.sample(range(1000, 1060), 60)
    edges = [(i, i + 1) for i in range(-20, 40)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2500, i) for i in range(2000, 2100)] + [
        (3000, 3000),
        (3002, 3001),
        (3002, 3001),
    ]
    rng.shuffle(edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), StagingArea(spark, "test")
    ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_temporary_staging_folder_is_deleted_on_error(spark):
    with pytest.raises(ZeroDivisionError), temporary_staging(spark, "test") as staging:
        assert staging.store(spark.range(3), "rows").count() == 3
        raise ZeroDivisionError
    assert not SharedPath.of(spark, staging.folder).exists()
