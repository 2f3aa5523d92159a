"""The command line lists jobs and runs one."""

from __future__ import annotations

import json
import os

from featgrid.__main__ import main
from featgrid.jobs import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(JOBS)


def test_run_a_declaration_file(spark, small_dir, scratch_dir):
    declaration = {"groups": [], "features": [{"column": "purchaseamount", "groups": [], "functions": ["count"]}]}
    path = os.path.join(scratch_dir, "declaration.json")
    with open(path, "w") as out:
        json.dump(declaration, out)
    target = os.path.join(scratch_dir, "result")
    assert main(["run", "declared_feature_extract", "--tables", small_dir, "--declaration", path, "--write", target]) == 0
    assert spark.read.parquet(target).columns == ["id", "feature_00000"]


def test_run_a_declaration_on_a_csv_file(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "sales.csv"), "w") as out:
        out.write('city,kind,units\nA,"x, y",9.5\nA,"x, y",100\nA,z,n/a\nB,,1\n')
    declaration = {"groups": [{"name": "many", "filters": [{"range": {"column": "units", "low": 9.7}}]}], "features": [{"column": "kind", "functions": ["count", "mode"]}]}
    path, target = os.path.join(scratch_dir, "declaration.json"), os.path.join(scratch_dir, "result")
    with open(path, "w") as out:
        json.dump(declaration, out)
    command = ["run", "declared_feature_extract", "--tables", scratch_dir, "--table", "sales.csv", "--id", "city", "--declaration", path, "--write", target]
    assert main(command) == 0
    assert sorted(map(tuple, spark.read.parquet(target).collect())) == [("A", 1, "x, y", 3, "x, y"), ("B", 0, None, 0, None)]
