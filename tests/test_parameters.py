import json
from datetime import date

import pytest

from skyledger.parameters import HOME_MARKET, DateWindow, Market, RunParameters

VALID_PARAMETERS = {
    "source_bookings_data_path": "in/",
    "start_date": "2019-01-01",
    "end_date": "2019-01-01",
}


def test_market_is_optional():
    window = DateWindow(date(2019, 1, 1), date(2019, 1, 1))
    assert RunParameters.from_json(json.dumps(VALID_PARAMETERS)) == RunParameters(
        "in/", window, HOME_MARKET
    )
    params_with_market = VALID_PARAMETERS | {"carrier": "Q0", "origin_country": "Fiji"}
    assert RunParameters.from_json(json.dumps(params_with_market)).market == Market(
        "Q0", "Fiji"
    )


@pytest.mark.parametrize("name", VALID_PARAMETERS)
def test_error_names_missing_parameter(name):
    params = {key: value for key, value in VALID_PARAMETERS.items() if key != name}
    with pytest.raises(ValueError, match=name):
        RunParameters.from_json(json.dumps(params))


@pytest.mark.parametrize(
    "start", ["", "2018-1-1", "20180101", "2018-02-30", "2019-01-02", 2018]
)
def test_rejects_start_date_that_is_invalid_or_after_end_date(start):
    with pytest.raises(ValueError, match="start_date"):
        RunParameters.from_json(json.dumps(VALID_PARAMETERS | {"start_date": start}))


@pytest.mark.parametrize("text", ["", "[]", "{"])
def test_from_json_requires_json_object(text):
    with pytest.raises(ValueError):
        RunParameters.from_json(text)


def test_date_window_requires_both_bounds():
    with pytest.raises(ValueError, match="both bounds"):
        DateWindow(date(2019, 1, 1), None)


def test_missing_file_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        RunParameters.from_file(spark, str(tmp_path / "parameters.json"))
