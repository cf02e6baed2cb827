from collections import Counter

import numpy as np
import pytest
from shelfrank.operators.ratings import with_train_test_split
from shelfrank.plans.ratings.matrix import train_test_split
from tests.brute_force import solve_ridge
from tests.support import rows, run_reference_sql


def rating_stddev(triples: list[tuple]) -> float:
    return float(np.std([rating for _, _, rating in triples]))


def prediction_rmse(pairs: list[tuple]) -> float:
    return float(
        np.sqrt(np.mean([(rating - prediction) ** 2 for rating, prediction in pairs]))
    )


def test_split_is_proportional_deterministic_and_grouped_by_user_product_pair(
    spark, shop
):
    split_df = train_test_split(spark, shop)
    assert rows(split_df.drop("side")) == rows(
        run_reference_sql(shop, "rating_triples")
    )
    assignments = set(rows(split_df, "num_id", "num_product", "side"))
    assert len(assignments) == len({row[:2] for row in assignments})
    most_rated_product = Counter(product for _, product, _ in assignments).most_common(
        1
    )[0][0]
    for pairs in (
        assignments,
        [row for row in assignments if row[1] == most_rated_product],
    ):
        assert (
            abs(sum(split == "train" for _, _, split in pairs) - 0.8 * len(pairs))
            <= 2 * len(pairs) ** 0.5
        )
    assert rows(with_train_test_split(split_df.drop("side").repartition(7))) == rows(
        split_df
    )
    assert rows(train_test_split(spark, shop, seed=1)) != rows(split_df)
