"""Edge-case tests for reports, using small inputs and hand-computed expected results."""

from datetime import date, timedelta

import pytest

from meterhouse.plans import audits, energy, holders, losses, market, service, typos
from tests.support import assert_same_rows, run_cases_concurrently, write_exports

day = date.fromisoformat
START = day("2020-01-01")


def days_after_start(days: int) -> date:
    return START + timedelta(days)


def make_readings(*entries) -> list[tuple]:
    """Build train-split readings for one meter from (account, date, kWh[, tariff]) tuples."""
    return [
        (
            account,
            0,
            "m",
            *(rate or ["10"]),
            kwh and float(kwh),
            read_date,
            "train",
            file_row,
        )
        for file_row, (account, read_date, kwh, *rate) in enumerate(entries)
    ]


def make_record(account, use="9", capacity=None, split="train") -> tuple:
    return account, 0, "LOW", capacity, "1", use, None, None, None, split


def make_contract(account, supplier, next_supplier, start, end) -> tuple:
    return account, 0, supplier, next_supplier, str(start), end, "train"


def make_requests(*entries) -> list[tuple]:
    return [
        ("1", 0, "recon", *entry, "test", file_row)
        for file_row, entry in enumerate(entries)
    ]


def theft(detection_date, confirmation_date="1/1/20", place="p") -> tuple:
    return "1", 0, detection_date, confirmation_date, None, None, place, "m"


CASES = {
    energy.energy_rollup: (
        {
            "raw_consumptions": make_readings(
                ("1", days_after_start(-1), 1),
                ("1", START, 2),
                ("2", START, 4),
                ("2", START, -8),
            ),
            "raw_records": [make_record("1", "9"), make_record("1", "10")],
        },
        [
            (3, 2019, "10", "10", 1, 1, 1.0),
            (3, 2020, "10", "10", 1, 1, 2.0),
            (3, 2020, None, "10", 1, 1, 4.0),
            (2, 2019, "10", None, 1, 1, 1.0),
            (2, 2020, "10", None, 1, 1, 2.0),
            (2, 2020, None, None, 1, 1, 4.0),
            (1, 2019, None, None, 1, 1, 1.0),
            (1, 2020, None, None, 2, 2, 6.0),
            (0, None, None, None, 3, 2, 7.0),
        ],
    ),
    energy.monthly_prorated_energy: (
        {
            "raw_consumptions": make_readings(
                ("1", day("2020-01-31"), 999),
                ("1", day("2020-03-01"), 60),
                ("1", day("2020-03-31"), 3),
            )
        },
        [("1", day("2020-02-01"), 29, 58.0), ("1", day("2020-03-01"), 31, 5.0)],
    ),
    energy.estimate_faulty_readings: (
        {
            "raw_consumptions": make_readings(
                *[
                    ("1", days_after_start(days), kwh)
                    for days, kwh in enumerate([None, 10, -1])
                ],
                *[
                    ("1", days_after_start(days), kwh)
                    for days, kwh in [(5, 2), (11, 7), (11, None)]
                ],
            )
        },
        [
            ("1", "m", START, None, None, "missing"),
            ("1", "m", days_after_start(1), 1, 10.0, "measured"),
            ("1", "m", days_after_start(2), 1, 3.0, "estimated"),
            ("1", "m", days_after_start(5), 3, 2.0, "measured"),
            ("1", "m", days_after_start(11), 6, 4.0, "estimated"),
        ],
    ),
    energy.tariff_history: (
        {
            "raw_consumptions": make_readings(
                *[
                    ("1", days_after_start(days), 1, rate)
                    for days, rate in zip([0, 1, 1, 2, 3], "acaba")
                ]
            )
        },
        [
            ("1", "m", START, days_after_start(2), "a", 2),
            ("1", "m", days_after_start(2), days_after_start(3), "b", 1),
            ("1", "m", days_after_start(3), None, "a", 1),
        ],
    ),
    market.supplier_switches: (
        {
            "raw_representations": [
                *[make_contract("1", "α", "β", START, days_after_start(10))] * 2,
                make_contract("2", "α", "β", START, days_after_start(15)),
                make_contract("3", "α", "γ", START, START),
                make_contract("4", "α", "γ", days_after_start(1), START),
                make_contract("5", "α", "α", START, days_after_start(1)),
            ]
        },
        [(2020, "α", "β", 2, 12.5, 2 / 3), (2020, "α", "γ", 1, 0.0, 1 / 3)],
    ),
    market.supplier_market_share: (
        {
            "raw_representations": [
                make_contract("1", "α", None, START, day("2020-02-01")),
                make_contract("2", "α", None, days_after_start(1), None),
                make_contract("3", "β", None, day("2020-02-01"), None),
            ]
        },
        [
            (START, "α", 1, 1.0),
            (day("2020-02-01"), "α", 1, 0.5),
            (day("2020-02-01"), "β", 1, 0.5),
        ],
    ),
    service.request_turnaround: (
        {
            "raw_requests": make_requests(
                *[("compl", START, days_after_start(days)) for days in range(-1, 10)],
                ("incompl", START, days_after_start(99)),
            )
        },
        [("recon", 2020, 12, 11, 4.5, 4, 8)],
    ),
    service.request_backlog: (
        {
            "raw_requests": make_requests(
                *[
                    ("incompl", START, end)
                    for end in (START, days_after_start(2), None, days_after_start(-1))
                ]
            )
        },
        [("recon", START, 3, 1, 2), ("recon", days_after_start(2), 0, 1, 1)],
    ),
    losses.theft_before_after: (
        {
            "raw_thefts": [theft("1/1/20"), theft("2/1/20")],
            "raw_consumptions": make_readings(
                *[
                    ("1", days_after_start(days), kwh)
                    for days, kwh in [(-365, 99), (-364, 1), (0, 3)]
                ],
                *[
                    ("1", days_after_start(days), kwh)
                    for days, kwh in [(1, 5), (365, 7), (366, 99)]
                ],
            ),
        },
        [("1", 0, START, 2, 2.0, 2, 6.0, 3.0)],
    ),
    losses.consumption_drops: (
        {
            "raw_consumptions": make_readings(
                *[
                    (account, days_after_start(-1), 100)
                    for account in ("half", "below", "once")
                ]
                * 2,
                *[("half", START, 50), ("below", START, 49)] * 2,
                ("once", START, 1),
            )
        },
        [("below", 0, 2020, 49.0, 100.0, 0.49)],
    ),
    losses.peer_low_consumers: (
        {
            "raw_consumptions": make_readings(
                *[(account, START, 999) for account in "abcde"],
                *[
                    (account, days_after_start(10), kwh)
                    for account, kwh in zip("abcde", [49, 50, 100, 200, 300])
                ],
            ),
            "raw_records": [
                *(make_record(account, "five") for account in "abcde"),
                *(make_record(account, "four") for account in "acde"),
            ],
        },
        [("five", "1", 1, "a", 0, 4.9, 10.0)],
    ),
    holders.split_drift: (
        {
            "raw_records": [
                *(make_record("1", capacity=value) for value in (1.0, 2.0, 2.0, 3.0)),
                *(
                    make_record("2", capacity=value, split="test")
                    for value in (2.0, 3.0)
                ),
            ],
            "raw_consumptions": make_readings(
                ("1", START, 1), ("2", START, 2), ("3", START, 0)
            ),
        },
        [
            ("contract_capacity", 4, 2, 0.25),
            ("acct_wgs84_x", 0, 0, None),
            ("acct_wgs84_y", 0, 0, None),
            ("css_ms_hs_use", 1, 1, 1.0),
        ],
    ),
    audits.audit_contract_chains: (
        {
            "raw_representations": [
                make_contract(
                    "1",
                    "α",
                    next_supplier,
                    days_after_start(start),
                    days_after_start(end),
                )
                for next_supplier, start, end in zip(
                    "αβααα", range(0, 50, 10), [10, 20, 29, 41, 50]
                )
            ]
        },
        [
            (
                "1",
                0,
                days_after_start(10),
                days_after_start(20),
                "α",
                "β",
                days_after_start(20),
                "α",
                "wrong_next",
            ),
            (
                "1",
                0,
                days_after_start(20),
                days_after_start(29),
                "α",
                "α",
                days_after_start(30),
                "α",
                "gap",
            ),
            (
                "1",
                0,
                days_after_start(30),
                days_after_start(41),
                "α",
                "α",
                days_after_start(40),
                "α",
                "overlap",
            ),
        ],
    ),
    audits.audit_row_balance: (
        {
            "raw_consumptions": make_readings(
                ("1", START, 1, "twice"), ("1", START, 1, "unlisted")
            ),
            "raw_rates": [("twice", "a"), ("twice", "b")],
            "raw_suppliers": [("π", "a"), ("π", "b")],
            "raw_representations": [
                make_contract("1", "Π", "π", START, None),
                make_contract("1", None, "π", START, None),
            ],
            "raw_thefts": [theft(None), theft(None, place=None)],
        },
        [
            ("raw_consumptions", 2, 0, 1, 3),
            ("raw_records", 0, 0, 0, 0),
            ("raw_representations", 2, 1, 3, 4),
            ("raw_requests", 0, 0, 0, 0),
            ("raw_thefts", 2, 1, 0, 1),
            ("raw_tests", 0, 0, 0, 0),
        ],
    ),
    typos.audit_repairs: (
        {
            "raw_thefts": [theft(None)],
            "raw_representations": [
                make_contract("1", "Π", None, "1199-11-22", None),
                ("2", 0, "Π", None, "1199-11-22", None, "test"),
            ],
        },
        [
            ("raw_thefts", "1", 0, "initial_detection_date", None, "1985-1-1"),
            ("raw_representations", "1", 0, "supplier", "Π", "π"),
            ("raw_representations", "1", 0, "start_date", "1199-11-22", "1999-11-22"),
        ],
    ),
    typos.audit_account_spellings: (
        {
            "raw_records": [make_record("00000000123")],
            "raw_tests": [
                (account, 0, None)
                for account in ("123.0", "123.0", " 00000000124", "12x")
            ],
        },
        [
            ("123.0", 2, "00000000123", True),
            (" 00000000124", 1, "00000000124", False),
            ("12x", 1, None, False),
        ],
    ),
    typos.audit_year_first_dates: (
        {"raw_thefts": [theft("2010-02-01", "2010-13-01")]},
        [
            (
                "1",
                0,
                "initial_detection_date",
                "2010-02-01",
                day("2010-02-01"),
                day("2002-10-20"),
            )
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dirs = {
        job: write_exports(tmp_path_factory.mktemp("in"), **CASES[job][0])
        for job in CASES
    }
    return run_cases_concurrently(
        lambda job: job(spark, input_dirs[job]).collect(), CASES
    )


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(results, job):
    assert_same_rows(results[job].result(), CASES[job][1])
