"""Tests for scalar column functions. Addresses and malformed fields are synthetic test data."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import transform

from duewatch.functions import account_traits as traits
from duewatch.functions.csv_fields import parse_strict, split_record, unquote
from duewatch.functions.numbers import fast_round
from duewatch.functions.outcomes import payment_outcome, payment_status, risk_label
from duewatch.functions.tax_ids import company_id, format_tax_id
from duewatch.functions.text import fold, snake_case, snake_case_name
from duewatch.schemas import INT, MONEY, TIMESTAMP
from tests.builders import evaluate_column


def assert_cases(spark, column_fn, cases, input_type="string"):
    assert (
        dict(zip(cases, evaluate_column(spark, column_fn, list(cases), input_type)))
        == cases
    )


def test_tax_ids_are_zero_padded_and_formatted(spark):
    assert_cases(
        spark,
        format_tax_id,
        {"1234567000189": "01.234.567/0001-89", "7": "00.000.000/0000-07"},
    )
    assert_cases(
        spark,
        company_id,
        {"1234567000189": "01.234.567", "01234567000260": "01.234.567"},
    )


def test_invalid_tax_ids_return_null(spark):
    invalid_ids = [
        None,
        "",
        " 123",
        "123\n",
        "123.0",
        "1" * 15,
        "01.234.567/0001-89",
        "١٢٣",
    ]
    assert_cases(spark, company_id, dict.fromkeys(invalid_ids))


def test_outcome_boundaries(spark):
    cases = {
        None: "unpaid",
        -1: "early",
        0: "on_time",
        1: "late_minor",
        5: "late_minor",
    }
    assert_cases(spark, payment_outcome, {**cases, 6: "late_major"}, "int")


def test_unknown_outcome_is_treated_as_unpaid(spark):
    assert_cases(
        spark,
        payment_status,
        {"late_minor": "current", "late_major": "late", "?": "unpaid"},
    )
    assert_cases(
        spark,
        risk_label,
        {"early": 0, "late_minor": 0, "late_major": 1, "unpaid": 1, None: 1},
    )


def test_owner_role_returns_first_match(spark):
    cases = {
        "Sócio-Proprietário": "owner",
        "SÓCIO": "partner",
        "Associado": "partner",
        "Diretor Administrativo": "director",
        "x\n" * 5000 + "Coordenadora": "manager",
        "Motorista": "other",
        "": "other",
        " nan": "other",
        "NaN": None,
        None: None,
    }
    assert_cases(spark, lambda title: traits.owner_role(fold(title)), cases)


def test_email_providers_require_exact_match(spark):
    cases = {
        "a@gmail.example": 0,
        "a@firm.example; b@yahoo.example": 0,
        "gmail": 0,
        "b@GMAIL.example": 1,
        "c@mygmail.example": 1,
        "": 1,
        None: None,
    }
    assert_cases(spark, traits.corporate_email, cases)


def test_locations_are_matched_without_normalization(spark):
    assert_cases(
        spark,
        traits.pooled_state,
        {"DF": "Outros", "SP": "SP", "df": "df", "": "", None: None},
    )
    cities = {"SAO PAULO": 1, "São Paulo": 0, "Natal ": 0, "Palmas": 0, None: None}
    assert_cases(spark, traits.in_capital, cities)


def test_converts_headers_to_snake_case(spark):
    cases = {
        "Fim período": "fim_periodo",
        "Fim-período": "fim_periodo",
        "Valor Total R$": "valor_total_r$",
        "CNPJFrota": "cnpj_frota",
        "dataConsulta2X": "data_consulta2_x",
        "TRANSAÇÕES": "transacoes",
    }
    assert_cases(spark, snake_case, cases)
    assert {header: snake_case_name(header) for header in cases} == cases


def test_only_well_formed_records_are_split(spark):
    long_text = 'say "hi", ' * 20_000
    cases = {
        "a,,c,": ["a", "", "c", ""],
        '"a,1","b""2","",\\': ["a,1", 'b"2', "", "\\"],
        '"two\nlines", x ': ["two\nlines", " x "],
        '"' + long_text.replace('"', '""') + '"': [long_text],
        'a"b,c': None,
        '"open,c': None,
        '"a"b,c': None,
        ' "a",c': None,
        "a,b\n": None,
    }
    assert_cases(spark, lambda line: transform(split_record(line), unquote), cases)


def test_parses_only_exactly_representable_numbers(spark):
    invalid_cases = dict.fromkeys(
        ["+1", " 1", "1.", ".5", "1e3", "n/d", "R$ 10,50", "9" * 60, "-"]
    )
    int_cases = {
        "12.0": 12,
        "-007": -7,
        "0" * 50 + "1": 1,
        "1.5": None,
        "2147483648": None,
    }
    assert_cases(
        spark, lambda text: parse_strict(text, INT), {**int_cases, **invalid_cases}
    )
    money_cases = {
        "10.5": Decimal("10.50"),
        "-1.23" + "0" * 60: Decimal("-1.23"),
        "9" * 16 + ".99": Decimal("9" * 16 + ".99"),
        "1" + "0" * 16: None,
        "1.234": None,
    }
    assert_cases(
        spark, lambda text: parse_strict(text, MONEY), {**money_cases, **invalid_cases}
    )


def test_parses_only_valid_timestamps(spark):
    invalid = [
        "2023-02-30",
        "31/01/2023",
        "2023-1-5",
        "2023-01-05T10:00:00",
        "0000-01-01",
    ]
    invalid += [
        "2023-01-05 24:00:00",
        "2023-01-05 10:00",
        "2023-01-05 10:00:00.1234567",
    ]
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2023-01-05 23:59:59.25": datetime(2023, 1, 5, 23, 59, 59, 250_000),
    }
    assert_cases(
        spark,
        lambda text: parse_strict(text, TIMESTAMP),
        {**cases, **dict.fromkeys(invalid)},
    )


def test_rounds_half_away_from_zero(spark):
    cases = {1 / 128: 0.007813, -1 / 128: -0.007813, -1e-9: 0.0, 1e17: 1e17, None: None}
    assert_cases(spark, lambda value: fast_round(value, 6), cases, "double")
