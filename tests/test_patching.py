"""Applying repairs to records. The misspelt and malformed records are synthetic."""

from portalyard.jobs.datasets import clean_datasets
from portalyard.operators.datasets.cleaning import propose_cell_repairs
from portalyard.operators.datasets.patching import resolve_repairs, apply_repairs
from tests.comparing import assert_rows
from tests.odd_rows import records

CELL_REPAIRS_SCHEMA = (
    "path string, record_no bigint, cid int, old_value string, new_value string"
)
KEY_REPAIRS_SCHEMA = """child_path string, record_no bigint, child_cid int, bad_value string, repaired_value string,
    n_edits int, n_agreeing int, n_candidates bigint, n_bad bigint, n_repaired bigint"""


def test_cell_is_repaired_only_if_all_trusted_proposals_agree(spark):
    cell_proposals = [
        ("p", 1, 0, None, "a"),
        ("p", 2, 0, "x", "a"),
        ("p", 3, 0, "x", "a"),
    ]
    more_frequent_repairs = [
        (2, "b", 1, 1, 1),
        (3, "b", 1, 0, 1),
        (4, "X", 0, 0, 5),
        (5, "b", 1, 3, 2),
    ]
    key_proposals = [
        *((*repair, 1, 2) for repair in more_frequent_repairs),
        (6, "X", 0, 3, 1, 2, 2),
    ]
    key_repairs = spark.createDataFrame(
        [("p", record_no, 0, "x", *rest) for record_no, *rest in key_proposals],
        KEY_REPAIRS_SCHEMA,
    )
    assert_rows(
        resolve_repairs(
            spark.createDataFrame(cell_proposals, CELL_REPAIRS_SCHEMA), key_repairs
        ).drop("path", "cid", "old_value"),
        [
            (1, "a", "repaired", ["a"], ["dependency"]),
            (2, None, "disputed", ["a", "b"], ["dependency", "reference"]),
            (3, "a", "repaired", ["a", "b"], ["dependency", "reference"]),
            (4, "X", "repaired", ["X"], ["reference"]),
            (5, None, "unconfirmed", ["b"], ["reference"]),
            (6, None, "unconfirmed", ["X"], ["reference"]),
        ],
    )


def test_patch_leaves_other_fields_and_records_unchanged(spark, table):
    cases = [
        ("a.csv", ' 1 ,old,"",,"x\ny"', {1: 'a,"b"'}, ' 1 ,"a,""b""","",,"x\ny"', [1]),
        ("a.csv", "short", {3: "d", 1: "b"}, "short,b,,d", [1, 3]),
        ("a.tsv", "1,5\told", {1: "a\tb"}, '1,5\t"a\tb"', [1]),
        ("a.csv", '"needless",quotes', {0: None}, '"needless",quotes', []),
        ("a.csv", '"torn', {0: "a"}, '"torn', []),
    ]
    records_df = table(
        "dataset_records",
        [(path, record_no, text) for record_no, (path, text, *_) in enumerate(cases)]
        * 2,
    )
    repairs = [
        (case[0], record_no, cid, None, new)
        for record_no, case in enumerate(cases)
        for cid, new in case[2].items()
    ]
    patched = apply_repairs(
        records_df.selectExpr("*", "1 AS patch"),
        spark.createDataFrame(repairs, CELL_REPAIRS_SCHEMA),
    )
    assert_rows(
        patched,
        [(case[0], record_no, *case[3:]) for record_no, case in enumerate(cases)] * 2,
    )


def test_cleaning_fixes_typos_without_propagating_parent_errors(table, tmp_path):
    firms = [[f"firm-{i**5:07d}", f"Owner {i}"] for i in range(10, 40)]
    child_rows = [
        [*firms[i % 30], i % 4, f"District {'NESW'[i % 4]}"] for i in range(120)
    ]

    def make_records():
        parent_records = records("p/aaaa-0001.csv", "firm,owner", *firms)
        return parent_records + records(
            "p/aaaa-0002.tsv", ["firm", "owner", "district no", "district"], *child_rows
        )

    firms[20][0] = firms[20][0].upper()
    expected = make_records()
    child_rows[5][0], child_rows[6][3], child_rows[7][3] = (
        child_rows[5][0].replace("firm", "frim"),
        None,
        "district w",
    )
    store = clean_datasets(table("dataset_records", make_records()), str(tmp_path))
    cleaned = store.read("records").drop("patched_cids")
    assert_rows(cleaned, expected)
    assert_rows(
        store.read("audit").filter("status = 'unconfirmed'").select("record_no"),
        zip([21, 51, 81, 111]),
    )
    audit = (
        store.read("audit")
        .filter("status = 'repaired'")
        .select("record_no", "old_value", "grounds")
    )
    assert_rows(
        audit,
        [
            (6, child_rows[5][0], ["reference"]),
            (7, None, ["dependency"]),
            (8, "district w", ["dependency"]),
        ],
    )
    assert propose_cell_repairs(cleaned).isEmpty()
