"""Tests for sorting lists and protocols with Russian collation."""

import pytest

from heatgrade import ALL, Edition, campaign
from heatgrade.operators.ordering import with_row_number
from heatgrade.plans.reports import listings
from heatgrade.session import run_concurrently
from tests.support.compare import collect_tuples
from tests.support.tables import create_df

SORTED_RUSSIAN_WORDS = [
    "арка",
    "Бак",
    "ежи",
    "ёлка",
    "Ёлка",
    "ель",
    "Ель",
    "Жук",
    "иск",
    "йод",
    "Яма",
]


def collect_in_row_order(df, column):
    return [value for _, value in collect_tuples(df, "row_no", column)]


@pytest.mark.parametrize("groups", [[], ["owner"]])
def test_yo_sorts_with_ye_and_case_only_breaks_ties(
    spread_spark, group_handling, groups
):
    # The collation ignores soft hyphens, but rows with the two spellings must not interleave.
    expected = [
        (name, n) for name in [*SORTED_RUSSIAN_WORDS, "Яма\xad", None] for n in range(3)
    ]
    df = create_df(
        spread_spark,
        "name string, n int, owner string",
        [(*row, "x") for row in expected[::-1]],
    )
    numbered_df = with_row_number(df, groups, ["name", "n"], "russian")
    assert collect_tuples(numbered_df, "row_no", "name", "n") == [
        (n, *r) for n, r in enumerate(expected, 1)
    ]


@pytest.fixture
def data(source):
    """Write a plant, facility, folder, device, inspector and finding for each Russian word."""
    facilities = [
        {"id": name, "name": name, "is_deleted": False} for name in SORTED_RUSSIAN_WORDS
    ]
    return source(
        plant=[
            {"facilities": facilities},
            *({"id": n, "name": n, "facilities": []} for n in SORTED_RUSSIAN_WORDS),
        ],
        inspector=[
            {
                "id": n,
                "full_name": name,
                "plant_ids": SORTED_RUSSIAN_WORDS if n else ["p1"],
            }
            for n, name in enumerate(SORTED_RUSSIAN_WORDS)
        ],
        equipment=[
            *(
                {"id": f"in {n}", "equipment_path": n, "is_container": True}
                for n in SORTED_RUSSIAN_WORDS
            ),
            *(
                {"id": name, "equipment_path": f"{name} > Pump"}
                for name in SORTED_RUSSIAN_WORDS
            ),
        ],
        equipment_defect=[{}, {"id": "its duplicate"}],
        inspection=[
            {"id": name, "equipment_id": name, "inspector_id": n}
            for n, name in enumerate(SORTED_RUSSIAN_WORDS)
        ],
        inspection_step=[
            {"id": name, "inspection_id": name} for name in SORTED_RUSSIAN_WORDS
        ],
    )


@pytest.mark.parametrize("choice", [{}, {"alphabet": "russian"}])
def test_lists_sort_by_code_point_unless_alphabet_is_set(spark, data, choice):
    names = SORTED_RUSSIAN_WORDS if choice else sorted(SORTED_RUSSIAN_WORDS)
    plant_kwargs = {"plant_name": "North", **choice}
    assert (
        collect_in_row_order(
            listings.plant_list(spark, data, inspector_id=1, **choice), "name"
        )
        == names
    )
    assert collect_in_row_order(
        listings.facility_list(spark, data, **plant_kwargs), "name"
    ) == [ALL, *names]
    assert collect_in_row_order(
        listings.equipment_list(spark, data, **plant_kwargs), "name"
    ) == [ALL, *names]
    assert (
        collect_in_row_order(
            listings.inspector_list(spark, data, **choice), "full_name"
        )
        == names
    )
    coverage_df = campaign.coverage_by_equipment(spark, data, **choice)
    assert collect_in_row_order(coverage_df, "full_folder_name") == names


def test_graded_protocol_applies_collation_to_all_parts(
    spark, data, out, group_handling
):
    campaign.graded_protocol(
        spark, data, alphabet="russian", print_ready=True, output_dir=out
    )
    protocol = Edition(spark, out)
    assert (
        collect_in_row_order(protocol.read("data"), "step_id") == SORTED_RUSSIAN_WORDS
    )
    assert (
        collect_in_row_order(protocol.read("body"), "step_id") == SORTED_RUSSIAN_WORDS
    )
    assert (
        collect_in_row_order(protocol.read("inspection_summary"), "full_folder_name")
        == SORTED_RUSSIAN_WORDS
    )
    deduplicated_names = [
        name for name in SORTED_RUSSIAN_WORDS if name not in ("Ёлка", "Ель")
    ]
    assert collect_tuples(protocol.read("header"), "inspectors") == [
        (", ".join(deduplicated_names),)
    ]


def test_express_protocol_and_duplicates_report_apply_collation(spark, data):
    def collect_step_ids(report):
        return collect_in_row_order(report(spark, data, alphabet="russian"), "step_id")

    reports = [campaign.express_protocol, campaign.duplicates_report]
    assert run_concurrently(spark, collect_step_ids, reports) == [
        SORTED_RUSSIAN_WORDS,
        SORTED_RUSSIAN_WORDS,
    ]
