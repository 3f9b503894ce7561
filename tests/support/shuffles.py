"""Helpers for inspecting the shuffles in a physical plan."""

import io
import re
from contextlib import redirect_stdout


def get_shuffled_columns(df):
    """Return the set of input column names for each shuffle exchange."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue(), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
