"""Test malformed registry responses against hand-written expected rows. All bodies are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from staffcast import jobs
from tests.awkward_data import FIRST_NPI, write_input_table
from tests.support import collect_sorted_rows

TAXONOMY = '{"desc": "Surgery", "primary": true}'
RESULT = '{"number": NPI, "taxonomies": [TAXONOMY]}'
BODY_TEMPLATES = [
    '{"results": [RESULT]},"x":1',
    '{"results": [RESULT]},"closed":true} <html>',
    '{"results": [RESULT, 5]}',
    '{"results": [{"number": NPI, "basic": 7, "taxonomies": [TAXONOMY, "x"]}]}',
    '{"note": 1, "note": 2, "results": [RESULT]}',
    '{"results": ["{\\"number\\": NPI}", RESULT]}',
    '{"results": [{"number": NPI.5}]}',
    '{"result_count": 0}, {"_seal": ""}]',
    '{"result_count": 0, "results": "none"}',
]
EXPECTED_PROVIDERS = [(FIRST_NPI + i, "Surgery", True) for i in (2, 3, 4)]


@pytest.fixture(scope="module")
def answers(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("answers")
    responses = []
    for i, template in enumerate(BODY_TEMPLATES):
        body = template.replace("RESULT", RESULT).replace("TAXONOMY", TAXONOMY)
        metadata = {
            "response_id": i,
            "requested_npi": FIRST_NPI + i,
            "fetched_at": datetime.now(),
        }
        responses.append(metadata | {"body": body.replace("NPI", str(FIRST_NPI + i))})
    write_input_table(input_dir, "registry_responses", responses)
    providers = [{"provider_npi": response["requested_npi"]} for response in responses]
    write_input_table(input_dir, "provider_productivity", providers)
    return str(input_dir)


@pytest.mark.parametrize("job", [jobs.stream_registry_upsert])
def test_provider_requires_well_formed_json_and_valid_first_result(spark, answers, job):
    assert (
        collect_sorted_rows(
            job(spark, answers).select("npi", "specialty_desc", "primary")
        )
        == EXPECTED_PROVIDERS
    )


def test_malformed_array_element_keeps_position_without_affecting_others(
    spark, answers
):
    assert collect_sorted_rows(jobs.registry_taxonomies(spark, answers)) == [
        (2, 1, 1, FIRST_NPI + 2, "Surgery", True),
        (3, 1, 1, FIRST_NPI + 3, "Surgery", True),
        (3, 1, 2, FIRST_NPI + 3, None, None),
        (4, 1, 1, FIRST_NPI + 4, "Surgery", True),
        (5, 2, 1, FIRST_NPI + 5, "Surgery", True),
    ]


def test_malformed_body_is_marked_failed_despite_valid_prefix(spark, answers):
    statuses = [
        row[-1]
        for row in collect_sorted_rows(jobs.registry_pull_status(spark, answers))
    ]
    assert statuses == ["failed"] * 2 + ["found"] * 3 + ["failed"] * 3 + ["no_result"]
