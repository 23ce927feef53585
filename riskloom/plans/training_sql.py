"""DuckDB SQL equivalents of the training jobs that don't fit a model."""

from riskloom.plans.frames_sql import MODEL_INPUTS, PERIOD_FEATURES
from riskloom.schemas import FEATURES

_EARLY_PERIOD_WINDOW = "FILTER (period = 'early') OVER ()"
_SCALED_COLUMNS = ", ".join(f"""({name} - avg({name}) {_EARLY_PERIOD_WINDOW})
        / if(min({name}) {_EARLY_PERIOD_WINDOW} = max({name}) {_EARLY_PERIOD_WINDOW}, 1, stddev_pop({name}) {_EARLY_PERIOD_WINDOW})
        AS {name}""" for name in FEATURES)

STANDARDIZE_FEATURES = f"""
SELECT sk_id_curr, period, {_SCALED_COLUMNS}
FROM (SELECT sk_id_curr, period, {MODEL_INPUTS} FROM {PERIOD_FEATURES})
QUALIFY count(*) {_EARLY_PERIOD_WINDOW} > 0
"""
