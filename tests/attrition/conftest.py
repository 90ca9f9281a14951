import random
from functools import cached_property

import pandas as pd
import pytest

from tallyworks.plans.attrition import sql
from tallyworks.plans.attrition.employees import (
    CATEGORICAL,
    ORDINAL,
    KEY,
    NOMINAL,
    NUMERIC,
)
from tests.support import read_pandas, run_sql
from tests.textbook import hash_keys


class EmployeeData:
    """Employee test data loaded from a directory into pandas, indexed by employee number."""

    def __init__(self, folder):
        self.folder = folder
        self.raw = read_pandas(folder, "employees").set_index(KEY).sort_index()
        self.label = self.raw.attrition.map({"Yes": 1, "No": 0})
        self.levels = self.raw[list(CATEGORICAL)].astype(
            dict.fromkeys(ORDINAL, "Int64")
        )
        scaled = (
            run_sql(sql.EMPLOYEE_SCALED_VALUES, folder)
            .to_pandas()
            .pivot(index=KEY, columns="feature")
        )
        self.filled = scaled["filled"]
        self.scaled = scaled["minmax"]
        self.attributes = pd.concat(
            [scaled["bin"].astype("Int64"), self.levels], axis=1
        )
        category_codes = self.levels.apply(
            lambda column: column.astype("category").cat.codes
        )
        self.codes = category_codes.clip(lower=0) / category_codes.max().clip(lower=1)

    @cached_property
    def model_input(self):
        long_df = run_sql(sql.ATTRITION_MODEL_INPUT, self.folder).to_pandas()
        return long_df.pivot(index=KEY, columns="feature", values="value").fillna(0)

    @cached_property
    def training(self):
        """Training set labels, ordered by the hash of the employee number."""
        digest = hash_keys(self.label.dropna().index.to_series(), 20).sort_values()
        return self.label[digest.index[digest >= "4"]].astype(int)

    @cached_property
    def test(self):
        return self.label.dropna().drop(self.training.index).astype(int)


@pytest.fixture(scope="session")
def usual(sample):
    return EmployeeData(sample)


@pytest.fixture(scope="session")
def few(small_sample):
    return EmployeeData(small_sample)


@pytest.fixture(scope="session")
def awkward(tables):
    """Small dataset with all-null and constant columns, many nulls, invalid labels and ordinals that missort as text."""
    rng = random.Random(3)
    employees = [
        {
            KEY: i * 7 - 20,
            "attrition": rng.choice(
                ["Yes", "Yes", "No", "No", "No", "No", "yes", None]
            ),
            **{name: rng.choice([-5, 0, 0, 1, 2, 5, 10, 20, None]) for name in NUMERIC},
            **{name: rng.choice([2, 2, 9, 10, None]) for name in ORDINAL},
            **{
                name: rng.choice(["a.b", "A.b", "it's `x`", "É", "", None])
                for name in NOMINAL
            },
            "education_field": f"rare{i}" if i % 10 == 0 else "common",
            "daily_rate": None,
            "hourly_rate": 7,
            "department": None,
            "over_time": "No",
            "standard_hours": 80,
        }
        for i in range(80)
    ]
    return EmployeeData(tables(employees=employees))


@pytest.fixture(params=["usual", "awkward"])
def staff(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def relabelled(tables, usual):
    """Path to a shuffled copy of the ``usual`` dataset with every test set label flipped."""
    flipped_df = usual.raw.copy()
    flipped_df.loc[usual.test.index, "attrition"] = usual.test.map({1: "No", 0: "Yes"})
    return tables(employees=flipped_df.sample(frac=1, random_state=1).reset_index())


@pytest.fixture(scope="session")
def many_levels(tables, usual):
    """High-cardinality dataset: two copies of ``usual`` with 3,000 job roles that predict attrition."""
    base_df = usual.raw.assign(
        job_role=[f"role {i % 3000}" for i in range(len(usual.raw))]
    )
    return EmployeeData(
        tables(
            employees=pd.concat([base_df, base_df], ignore_index=True).reset_index(
                names=KEY
            )
        )
    )


@pytest.fixture(scope="session")
def with_outliers(tables, usual):
    """Factory for ``n_copies`` of ``usual`` plus 14 outliers, each with one numeric feature at 100 times its maximum."""
    outliers = usual.raw[: len(NUMERIC)].copy()
    for key, name in zip(outliers.index, NUMERIC):
        outliers.loc[key, name] = 100 * usual.raw[name].max()

    def build(n_copies):
        employees = pd.concat([outliers, *[usual.raw] * n_copies], ignore_index=True)
        return EmployeeData(tables(employees=employees.reset_index(names=KEY)))

    return build
