"""Synthetic test input tables whose hiring requests are generated by a known rule."""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

from staffcast.functions.periods import add_months
from staffcast.study import DEFAULT_STUDY
from tests.awkward_data import write_input_table

N_DEPARTMENTS = 30

# Edge cases that must not affect the rule: invalid keys, and a row with no valid values.
_EDGE_CASE_PRODUCTIVITY = [
    {},
    {"dept_name": None, "post_pd": 201801, "completed_appts": "7"},
    {"dept_name": "0", "post_pd": 201813, "completed_appts": "7"},
    {"dept_name": "1", "post_pd": 201801, "wrvus": math.inf, "completed_appts": "n/a"},
    {
        "dept_name": "2",
        "post_pd": 201903,
        "uhcwrvus": math.nan,
        "provider_type": "New in 2019",
    },
]
_EDGE_CASE_REQUESTS = [
    {"request_id": 2, "date_created": datetime(2018, 1, 1)},
    {"request_id": 2, "dept": "0", "date_created": datetime(2099, 1, 1)},
]


def write_planted_tables(
    output_dir: Path, should_request: Callable[[bool, bool], bool], months_later: int
) -> None:
    """Write inputs with a request `months_later` iff `should_request(slots_full, long_waits)`."""
    rng = random.Random(5)
    productivity = []
    requests = []
    for dept in map(str, range(N_DEPARTMENTS)):
        requests.append({"request_id": 0, "dept": dept})
        for month in DEFAULT_STUDY.calendar.periods:
            slots_full = rng.random() < 0.45
            long_waits = rng.random() < 0.45
            counters = {
                "slots_available": 100,
                "completed_appts": 90 if slots_full else 50,
                "new_patient_appts_scheduled": 10,
                "new_patient_appts_total_lag": 400 if long_waits else 100,
                "new_patient_appts_14_days": rng.randrange(10),
            }
            row = {
                "dept_name": dept,
                "post_pd": month,
                "provider_clinical_fte": rng.uniform(1, 2),
            }
            productivity.append(
                row | {name: str(count) for name, count in counters.items()}
            )
            if should_request(slots_full, long_waits):
                request_date = datetime(
                    *divmod(add_months(month, months_later), 100), 15
                )
                requests.append(
                    {"request_id": 1, "dept": dept, "date_created": request_date}
                )
    write_input_table(
        output_dir, "provider_productivity", productivity + 2 * _EDGE_CASE_PRODUCTIVITY
    )
    write_input_table(
        output_dir, "hiring_requests", requests + requests[:9] + _EDGE_CASE_REQUESTS
    )
    for table in ("department_lists", "registry_responses", "registry_cache_lines"):
        write_input_table(output_dir, table, [])
