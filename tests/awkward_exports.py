"""Synthetic exports with ties, conflicts, malformed values and a hot key covering a third of each table."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Synthetic test values that are deliberately unusual or malformed.
_EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "inconnue",
    "45123",
    "9999-12-31",
    "2023-02-30",
    "31/04/2024",
    "13/13/2024",
    "2024-3-9",
]
_EDGE_CASE_DATES += [
    "2024-03-31 02:30",
    "2024-01-31 24:00",
    "2024-02-29T23:59:59.9999999-05:00",
    "1999-12-31",
    "2031-01-17",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "\t",
    "nan",
    "inf",
    "1e999",
    "7 500",
    "7500,5",
    "12d",
    "-250.75",
    "+.5",
    "7.50E+03",
    "0",
    "3.",
]
_EDGE_CASE_NUMBERS += ["0.005", "0.015", "1234.567891", "98765432.1"]


def write_edge_case_exports(
    folder: Path, num_agents: int = 900, num_deals: int = 4000, num_mandates: int = 1500
) -> None:
    """Write the agent, deal and mandate exports into ``folder``."""
    rng = random.Random(7)

    def random_key(upper_bound: int) -> int | None:
        return rng.choices([1, None, rng.randrange(-2, upper_bound)], [33, 7, 60])[0]

    def maybe_pad(text: str | None) -> str | None:
        return f"\xa0{text}\n" if text is not None and rng.random() < 0.1 else text

    def random_date() -> str | None:
        day = datetime(2020, 1, 1) + timedelta(minutes=rng.randrange(6 * 365 * 24 * 60))
        variants = [
            f"{day:%Y-%m-%d}",
            f"{day:%d/%m/%Y %H:%M}",
            f"{day.month}/{day.day}/{day.year}",
            f"{day.isoformat()}Z",
        ]
        return maybe_pad(
            rng.choices(
                [*variants, rng.choice(_EDGE_CASE_DATES)], [50, 12, 12, 10, 16]
            )[0]
        )

    def random_number() -> str | None:
        return maybe_pad(
            rng.choice(
                [
                    str(rng.randrange(1, 9) * 1000),
                    f"{rng.uniform(0, 9000):.2f}",
                    rng.choice(_EDGE_CASE_NUMBERS),
                ]
            )
        )

    def random_received_at() -> datetime:
        return datetime(
            rng.choice([2023, 2024, 2025]), rng.choice([1, 6, 12]), rng.choice([1, 30])
        )

    def random_email() -> str | None:
        address = f"Pers{rng.choice('éÉ')}{rng.randrange(700)}@reseau.example"
        return maybe_pad(
            rng.choices(
                [address, "accueil@reseau.example", "aucun", "", None],
                [75, 10, 5, 5, 5],
            )[0]
        )

    def write_export(name: str, num_rows: int, **generators) -> None:
        columns = {
            column: [generate() for _ in range(num_rows)]
            for column, generate in generators.items()
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")

    row_numbers = iter(
        rng.sample(range(-50, 10 * (num_agents + num_deals)), num_agents + num_deals)
    )
    write_export(
        "agent_export",
        num_agents,
        row_no=lambda: next(row_numbers),
        id_conseiller=lambda: random_key(600),
        mail=random_email,
        departement=lambda: maybe_pad(
            rng.choice(["75", "75", "75", "1", "01", "2A", "2a", "971", "", None])
        ),
        date_entree=random_date,
        date_sortie=lambda: rng.choice([None, random_date()]),
        sexe=lambda: maybe_pad(rng.choice(["F", "M", "f", "", None])),
        age=lambda: rng.choice(
            ["34", "34.0", "59.9", "34 ans", "-1", "130", "0", None]
        ),
        received_at=random_received_at,
    )
    write_export(
        "deal_export",
        num_deals,
        row_no=lambda: next(row_numbers),
        transaction_id=lambda: random_key(3000),
        id_conseiller=lambda: random_key(600),
        id_mandat=lambda: random_key(500),
        date_compromis=random_date,
        date_acte=lambda: rng.choice([None, random_date(), random_date()]),
        honoraires_ht=random_number,
        commentaire=lambda: rng.choice(
            [None, "NA", " NA ", ' "vu", à\r\nrevoir\\', "\n", "🏠\r"]
        ),
        received_at=random_received_at,
    )
    write_export(
        "mandate_export",
        num_mandates,
        id_mandat=lambda: random_key(500),
        id_conseiller=lambda: random_key(12),
        date_mandat=lambda: rng.choice([random_date(), "2022-05-01"]),
        type_mandat=lambda: maybe_pad(
            rng.choice(["simple", "EXCLUSIF", "DÉLÉGUÉ", "", None])
        ),
        received_at=random_received_at,
    )
