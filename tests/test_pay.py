"""Compare medians and percentiles with exact results from a full sort."""

import math
import random
from collections import Counter, defaultdict
from itertools import product
from statistics import median

from jobtide.operators.medians import exact_median
from jobtide.operators.pay import starting_pay_percentiles
from jobtide.plans.reports.queries import approx_salary_quantiles
from jobtide.plans.statements import all_statements
from tests.support import duck
from tests.support.frames import assert_same_rows

QUANTILES = (0.1, 0.5, 0.9, 0.99)


def test_median_is_exact_within_and_across_buckets(spark):
    rng = random.Random(2)
    groups = {
        key: [1000.0 + rng.randrange(spread) for _ in range(size)]
        for key, (size, spread) in enumerate(
            product((1, 2, 3, 4, 51, 600), (1, 4, 10**6))
        )
    }
    groups[None] = [1e-300, 1e300]
    counts = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    frequencies_df = spark.createDataFrame(
        counts, "key int, value double, copies bigint"
    )
    assert_same_rows(
        exact_median(frequencies_df, ["key"], "value", "copies"),
        [(key, median(values)) for key, values in groups.items()],
    )


def test_percentiles_are_observed_salaries_within_rank_tolerance(spark, data_dir):
    statement = f"""
        SELECT year(data_movimentacao), uf, salario FROM ({all_statements()["unified_movements"]})
        WHERE admissoes = 1 AND salario > 0 AND data_movimentacao IS NOT NULL ORDER BY salario
    """
    salaries = defaultdict(list)
    for year, state, salary in duck.run_sql(data_dir, statement)[1]:
        salaries[year, state].append(salary)
    rows = approx_salary_quantiles(spark, data_dir).collect()
    assert Counter({row[:2]: row.paid_hires for row in rows}) == {
        key: len(values) for key, values in salaries.items()
    }
    for row in rows:
        values, size = salaries[row[:2]], row.paid_hires
        for quantile, estimate in zip(QUANTILES, row[3:]):
            assert (
                estimate
                in values[
                    max(1, math.floor((quantile - 0.005) * size))
                    - 1 : math.ceil((quantile + 0.005) * size)
                ]
            )


def test_percentiles_stay_within_tolerance_when_merging_many_partitions(spark):
    size = 400_009
    hires_df = spark.range(0, size, 1, 40).selectExpr(
        "1 AS admissoes",
        "DATE'2020-01-01' AS data_movimentacao",
        "1 AS uf",
        f"double(id * 7919 % {size} + 1) AS salario",
    )
    estimates = starting_pay_percentiles(hires_df).first()[3:]
    assert all(
        abs(estimate - quantile * size) <= 0.002 * size
        for quantile, estimate in zip(QUANTILES, estimates)
    )
