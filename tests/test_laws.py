"""Check that results are invariant to holdout values, file layout and task failures."""

import ast
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest

import slopewise
from slopewise.catalog import JOBS
from slopewise.sources.tables import TARGET
from tests import brute_force
from tests.support import assert_same_rows, load, write_table

PACKAGE = Path(slopewise.__file__).parent
LAYERS = [
    "functions",
    "sources",
    "operators",
    "features",
    "models",
    "evaluation",
    "plans",
]


@pytest.fixture(scope="module")
def other_test_rows(made_up, tmp_path_factory):
    records = load(made_up, "patient_records")
    reference = brute_force.Records(made_up)
    is_test = np.isin(records["record_id"], np.array(reference.ids)[reference.test])
    for name in ("bmi", TARGET):
        perturbed = pc.if_else(
            is_test, pc.multiply(records[name], -1000), records[name]
        )
        records = records.set_column(records.column_names.index(name), name, perturbed)
    return write_table(tmp_path_factory.mktemp("changed"), "patient_records", records)


@pytest.fixture(scope="module")
def in_many_files(made_up, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("files")
    records = load(made_up, "patient_records")
    sorted_indices = pc.sort_indices(records[TARGET]).to_numpy()
    for part, indices in enumerate(np.array_split(sorted_indices, 7)):
        write_table(
            data_dir / "patient_records.parquet", f"part{part}", records.take(indices)
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["standardized_coefficients", "interpret_model_features"]
)
def test_held_out_rows_do_not_affect_the_models(spark, made_up, other_test_rows, name):
    assert_same_rows(
        JOBS[name](spark, other_test_rows), JOBS[name](spark, made_up), 1e-12
    )


@pytest.mark.parametrize(
    "name",
    ["full_tree_predictions", "cross_validate_scaled", "per_site_models", "rank_rows"],
)
def test_results_are_invariant_to_row_order_and_file_layout(
    spark, made_up, in_many_files, name
):
    assert_same_rows(JOBS[name](spark, in_many_files), JOBS[name](spark, made_up))


def test_results_are_unchanged_after_task_retries():
    """Run in a subprocess because task retries require a different Spark master setting."""
    command = [sys.executable, "-m", "tests.flaky_run"]
    run = subprocess.run(
        command, cwd=PACKAGE.parent, capture_output=True, text=True, timeout=300
    )
    assert run.returncode == 0, run.stderr[-2000:]


@pytest.mark.parametrize("layer", LAYERS)
def test_layer_does_not_import_higher_layers(layer):
    forbidden = [
        f"slopewise.{name}"
        for name in [*LAYERS[LAYERS.index(layer) + 1 :], "streaming"]
    ]
    for path in (PACKAGE / layer).glob("*.py"):
        imports = [
            n for n in ast.parse(path.read_text()).body if isinstance(n, ast.ImportFrom)
        ]
        assert not [
            n.module for n in imports if n.module.startswith(tuple(forbidden))
        ], path
