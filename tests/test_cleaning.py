from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit

from pitchledger.config import ScrapeSettings, Season
from pitchledger.functions import cleaning, text, urls
from pitchledger.operators.records import conform_records
from pitchledger.schemas import PLAYER_RECORD
from tests.support.tables import make_df, make_record

CASES = {
    cleaning.clean_money: {
        "12,50 mill. €": 12_500_000,
        "4,10 mill. €": 4_100_000,
        "800\u00a0MIL\u00a0€": 800_000,
        "-0,0019 mil": -1,
        ",5 mill.": 500_000,
        "9223372036854,775807 mill.": 2**63 - 1,
        "9223372036854,775808 mill.": 0,
        "1.200,00 mill. €": 0,
        "1e3 mil": 0,
        ". mil": 0,
        "500 €": 0,
        "-": 0,
        "": 0,
        None: 0,
    },
    cleaning.clean_age: {
        "14/03/2001 (24)": 24,
        "(1) (\u20032)": 2,
        "31": 31,
        "31)": None,
        "2.0": None,
        "-": None,
    },
    cleaning.clean_height: {
        "1,85 m": 185,
        "1.85m": 185,
        "185 cm": None,
        "1,8 m": None,
        None: None,
    },
    cleaning.clean_contract_end: {
        "30/06/2027": date(2027, 6, 30),
        "1/7/2026": date(2026, 7, 1),
        "31/02/2027": None,
        "30/06/27": None,
        "1/1/0000": None,
        "2027-06-30": None,
        "06/2027": None,
    },
    cleaning.clean_count: {
        "2.340'": 2340,
        "-": 0,
        " ": 0,
        "-4": -4,
        "1,5": None,
        "9" * 19: None,
    },
    text.to_integer: {
        "+7": 7,
        "007": 7,
        " 7": None,
        "7\n": None,
        "\u0667": None,
        str(-(2**63)): -(2**63),
    },
    urls.page_kind: {
        "https://a.example/ana/profil/spieler/1": "profil",
        "https://a.example/ana/transfers?page=2": "transfers",
        "https://a.example/profil/noticias/1": "other",
        "https://a.example/ana/Profil/1": "other",
        "https://a.example/profil": "other",
        "https://profil/": "other",
    },
}


def evaluate(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [result for (result,) in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize("function", CASES)
def test_parses_raw_text(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_clean_days_out_uses_first_cell_with_days_keyword(spark):
    rows = [
        ["25/26", "23 días"],
        ["23 DIAS"],
        ["1 día"],
        ["1.024 días"],
        ["? días", "9 días"],
        [],
    ]
    assert evaluate(spark, cleaning.clean_days_out, rows, "array<string>") == [
        23,
        23,
        0,
        1,
        0,
        0,
    ]


def test_clean_position_removes_literal_player_name(spark):
    cells = ["A. (Ruiz) Pivote A. (Ruiz)", "Ab Ruiz", None]
    positions = evaluate(
        spark, lambda cell: cleaning.clean_position(cell, lit("A. (Ruiz)")), cells
    )
    assert positions == ["Pivote", "Ab Ruiz", ""]


def test_contains_any_is_literal_case_insensitive_and_accent_sensitive(spark):
    names = ["T. BREZALLA", "Tx Brezalla", "FÚTBOL", "futbol"]
    matches = evaluate(
        spark, lambda name: text.contains_any(name, ["T. Brezalla", "fútbol"]), names
    )
    assert matches == [True, False, True, False]
    assert (
        evaluate(spark, lambda name: text.contains_any(name, []), names) == [False] * 4
    )
    names = ["WEIß & [^B]-\\", "WEIS & [^B]-\\"]
    assert evaluate(
        spark, lambda name: text.contains_any(name, ["weiß & [^b]-\\"]), names
    ) == [True, False]


def test_page_urls_use_configured_site_and_season(spark):
    def build_urls(href):
        profile_url = urls.profile_url(
            href, ScrapeSettings(Season(2030), "https://b.example")
        )
        return array(
            *(urls.detail_url(profile_url, kind) for kind in urls.DETAIL_KINDS)
        )

    assert evaluate(spark, build_urls, ["/ana/profil/spieler/1"])[0] == [
        "https://b.example/ana/profil/spieler/1/plus/0?saison=2030",
        "https://b.example/ana/leistungsdaten/spieler/1/plus/0?saison=2030",
        "https://b.example/ana/verletzungen/spieler/1/plus/0?saison=2030",
        "https://b.example/ana/transfers/spieler/1",
    ]


def test_season_labels_and_last_day_derive_from_start_year():
    season = Season.parse("1999-2000")
    assert (season.label, season.short_label, season.last_day) == (
        "1999-2000",
        "99/00",
        date(2000, 6, 30),
    )
    with pytest.raises(ValueError, match="not a season"):
        Season.parse("2025-2027")


def test_conform_records_casts_to_schema_and_converts_nan_to_null(spark):
    records_df = make_df(spark, "scraped_players", [make_record("Ana")])
    conformed_df = conform_records(
        records_df.withColumns({"age": lit(float("nan")), "goals": lit(3.0)})
    )
    assert conformed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in PLAYER_RECORD
    ]
    assert tuple(conformed_df.select("age", "goals").first()) == (None, 3)
