import json

import pytest

from quaybook.config import DIRECTION_RULES, FAMILIES, Config
from quaybook.errors import ConfigError


def test_config_file_overrides_only_specified_keys(tmp_path):
    overrides = {
        "families": {
            "priceadj": {"note_types": {"lc charge": ["zl2"]}},
            "fees": {"sheet_prefixes": ["FEE"]},
        },
        "direction_rules": {"shifting": "receivable", "CLAIM": "SIGN"},
        "debit_code": "DR",
    }
    (tmp_path / "desk.json").write_text(json.dumps(overrides))
    config = Config.load(tmp_path / "desk.json")

    assert config.families["demdesp"] == FAMILIES["demdesp"]
    assert (
        config.families["priceadj"].sheet_prefixes
        == FAMILIES["priceadj"].sheet_prefixes
    )
    assert config.families["priceadj"].note_types == {"LC CHARGE": ("ZL2",)}
    assert list(config.direction_rules) == [*DIRECTION_RULES, "SHIFTING"]
    assert config.direction_rules["CLAIM"] == "SIGN"
    assert (config.debit_code, config.credit_code) == ("DR", "ZDP")
    assert config.family("all").sheet_prefixes[-1] == "FEE"
    assert config.family("fees, demdesp").sheet_prefixes == ("FEE", "DEM")
    assert Config.load(None) == Config()


def test_new_status_keywords_take_precedence():
    assert (
        next(
            iter(
                Config()
                .updated({"status_keywords": {"unpaid": "pending"}})
                .status_keywords
            )
        )
        == "UNPAID"
    )


def test_header_override_replaces_column_defaults():
    fields = (
        Config()
        .updated({"headers": {"payments": {"paid": ["Cash In"]}}})
        .layouts["payments"]
        .fields
    )
    assert [field.headers for field in fields[:2]] == [
        ("N° facture", "Invoice"),
        ("Cash In",),
    ]


def test_unknown_family_error_lists_known_families():
    with pytest.raises(ConfigError, match="'rebates'.*demdesp, priceadj"):
        Config().family("rebates")


@pytest.mark.parametrize(
    "changes",
    [
        {"familys": {}},
        {"families": {"fees": {}}},
        {"families": {"fees": {"sheet_prefixes": "FEE"}}},
        {"families": {"priceadj": {"prefixes": ["FEE"]}}},
        {"direction_rules": {"SHIFTING": "UPWARDS"}},
        {"headers": {"receipts": {}}},
        {"headers": {"payments": {"payer": ["Payer"]}}},
    ],
)
def test_invalid_override_raises_config_error(changes):
    with pytest.raises(ConfigError):
        Config().updated(changes)
