"""The rules on single raw rows. The bad values are made up for the tests."""

import pytest

from gustline import Fleet, Settings
from gustline.plans.validation import parse_and_validate
from tests.building import make_df, make_raw_row, make_raw_df, values

# Field overrides applied to a valid row for turbine 1, paired with the expected error codes.
CASES = [
    ({}, ""),
    ({"wind_speed": "60", "wind_direction": "359", "power_output": "10"}, ""),
    ({"wind_speed": "0", "wind_direction": "-0", "power_output": "0e9"}, ""),
    (
        {
            "wind_speed": None,
            "wind_direction": "",
            "power_output": "  ",
            "_rescued_data": " ",
        },
        "",
    ),
    ({"timestamp": None}, "invalid_timestamp"),
    ({"timestamp": "2024-09-02 04:00:01"}, "timestamp_not_on_hour"),
    ({"turbine_id": "1.0"}, "invalid_turbine_id"),
    ({"turbine_id": "5"}, "invalid_turbine_id"),
    ({"turbine_id": "0"}, "invalid_turbine_id,turbine_file_mismatch"),
    ({"source_file": "data_group_1.csv.bak"}, "invalid_source_file"),
    ({"source_file": None}, "invalid_source_file"),
    ({"source_file": "data_group_11.csv"}, "turbine_file_mismatch"),
    ({"wind_speed": "8,5"}, "invalid_wind_speed"),
    ({"wind_speed": "60.01"}, "wind_speed_out_of_range"),
    ({"wind_direction": "SW"}, "invalid_wind_direction"),
    ({"wind_direction": "359.5"}, "wind_direction_out_of_range"),
    ({"power_output": "\t"}, "invalid_power_output"),
    ({"power_output": "NaN"}, "power_output_out_of_range"),
    ({"_rescued_data": "{}"}, "rescued_data_present"),
    (
        {
            "_rescued_data": "?",
            "power_output": "-1",
            "wind_speed": "x",
            "timestamp": "noon",
        },
        "invalid_timestamp,invalid_wind_speed,power_output_out_of_range,rescued_data_present",
    ),
]


@pytest.fixture(params=["numbered", "register"])
def four_turbines(request, spark) -> Fleet:
    if request.param == "numbered":
        return Fleet.numbered(spark, 4)
    return Fleet(make_df(spark, "turbine_id int", [(1,), (2,), (3,), (4,)]))


def test_reports_all_error_codes_per_row_in_rule_order(
    spark, four_turbines, either_route
):
    rows = [
        make_raw_row(1, 0, loaded=i, **overrides)
        for i, (overrides, _) in enumerate(CASES)
    ]
    validated_df = parse_and_validate(
        make_raw_df(spark, *rows), four_turbines, Settings()
    )
    actual = values(validated_df, "ingestion_timestamp", "error_codes", "is_valid")
    assert [row[1:] for row in actual] == [(codes, not codes) for _, codes in CASES]


def test_turbines_per_file_is_configurable(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_row(2, 0),
        make_raw_row(3, 0),
        make_raw_row(4, 0, source_file="data_group_2.csv"),
    )
    validated_df = parse_and_validate(
        raw_df, Fleet.numbered(spark, 4), Settings(turbines_per_file=2)
    )
    assert values(validated_df.filter("is_valid"), "turbine_id") == [2, 4]


def test_waived_rule_is_recorded_without_rejecting_rows(spark):
    raw_df = make_raw_df(
        spark, make_raw_row(1, 0, "11"), make_raw_row(1, 0, "11", wind_speed="x")
    )
    settings = Settings(waived_rules=("power_output_out_of_range",))
    validated_df = parse_and_validate(raw_df, Fleet.numbered(spark, 1), settings)
    assert values(validated_df, "error_codes", "waived_codes") == [
        ("", "power_output_out_of_range"),
        ("invalid_wind_speed", "power_output_out_of_range"),
    ]


@pytest.mark.parametrize(
    "code", ["no_such_rule", "invalid_timestamp", "invalid_turbine_id"]
)
def test_unknown_and_key_column_rules_cannot_be_waived(spark, code):
    with pytest.raises(ValueError, match=code):
        parse_and_validate(
            make_raw_df(spark), Fleet.numbered(spark, 1), Settings(waived_rules=(code,))
        )


def test_missing_columns_default_to_null_and_ingestion_timestamp_to_now(spark):
    raw_df = make_raw_df(spark, make_raw_row(1, 0)).select(
        "timestamp", "turbine_id", "source_file"
    )
    row = parse_and_validate(raw_df, Fleet.numbered(spark, 1), Settings()).first()
    assert row.is_valid
    assert (row.power_output, row.source_file_modified_at) == (None, None)
    assert row.ingestion_timestamp > row.timestamp


@pytest.mark.parametrize(
    "bad",
    [
        {"turbines_per_file": 0},
        {"window_hours": 0},
        {"sigma": float("nan")},
        {"run_id": ""},
    ],
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        Settings(**bad)
