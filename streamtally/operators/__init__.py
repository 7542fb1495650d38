"""DataFrame-to-DataFrame operators of keyed counting.

Key and weight columns are parameters, so the operators count any keyed
stream, not only words.  Table forms take rows that carry a batch label and
compute every tick in one plan.
"""

from streamtally.operators.asof import join_latest
from streamtally.operators.counts import assign_batches, batch_counts, batch_record_counts
from streamtally.operators.folds import TickValues, fold_state, fold_state_keyed
from streamtally.operators.ranges import join_intervals
from streamtally.operators.sessions import key_sessions
from streamtally.operators.tokenize import record_values, split_fields, split_words, unit_weights
from streamtally.operators.totals import changed_keys, fill_forward, flagged_totals, running_totals, total_spans, totals_as_of
from streamtally.operators.windows import (
    sliding_window_rows,
    window_ends,
    window_running_totals,
    window_sums,
)

__all__ = [
    "TickValues",
    "batch_counts",
    "fill_forward",
    "fold_state",
    "fold_state_keyed",
    "join_intervals",
    "join_latest",
    "key_sessions",
    "record_values",
    "total_spans",
    "unit_weights",
    "window_ends",
    "window_sums",
]
