"""Helpers for inspecting physical plans, including those of a job's intermediate tables."""

import io
import re
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter


def get_plan_text(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_columns(*plans):
    """Return the input columns of each shuffle in the given plans."""
    return [
        columns
        for plan in plans
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write inside the ``with`` block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(get_plan_text(writer._df))
        return original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", explain_and_write)
        yield plans
