"""Map source headers to canonical field names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from deedflow.functions.sql import quoted
from deedflow.sources.headers import clean_headers, clean_name

Aliases = Mapping[str, Sequence[str]]

# Source headers for each agent and deal field, in priority order.
DEFAULT_ALIASES: Aliases = {
    "agent_id": (
        "agent_id",
        "id_conseiller",
        "conseiller_id",
        "user_id",
        "mandataire_id",
        "id_mandataire",
    ),
    "agent_email": ("email", "mail", "e_mail"),
    "agent_sex": ("sexe", "gender"),
    "agent_age": ("age",),
    "agent_department": (
        "departement",
        "dept",
        "department",
        "code_departement",
        "code_dept",
    ),
    "agent_joined_at": (
        "date_entree",
        "joined_at",
        "created_at",
        "date_affiliation",
        "date_inscription",
    ),
    "agent_left_at": ("date_sortie", "left_at", "churned_at", "date_resiliation"),
    "compromise_signed_at": (
        "signed_at",
        "date_signature",
        "date_compromis",
        "compromis_signed_at",
    ),
    "deed_at": (
        "date_acte",
        "deed_at",
        "attestation_acte_date",
        "acte_authentique_date",
    ),
    "fees_ht": ("honoraires_ht", "fees_ht", "commission_ht", "ca_ht", "revenue_ht"),
}
# Source headers for each sales mandate field, in priority order.
MANDATE_ALIASES: Aliases = {
    "mandate_id": ("mandat_id", "id_mandat", "mandate_id"),
    "mandate_created_at": (
        "mandat_created_at",
        "mandate_created_at",
        "date_mandat",
        "date_signature_mandat",
        "created_at_mandat",
    ),
    "mandate_type": ("type_mandat", "mandate_type", "type_de_mandat"),
    "agent_id": DEFAULT_ALIASES["agent_id"],
}
# Source headers for the sale agreement id.
TRANSACTION_ALIASES: Aliases = {
    "transaction_id": (
        "compromis_id",
        "id_compromis",
        "saleagreement_id",
        "transaction_id",
        "n_dossier",
    ),
}
# The only field that falls back to a table's first column when no alias matches.
FALLBACK_FIELD = "agent_id"


def completed(aliases: Aliases) -> Aliases:
    """Return ``aliases`` with defaults for any missing transaction and mandate fields."""
    return {**TRANSACTION_ALIASES, **MANDATE_ALIASES, **aliases}


def normalize_aliases(aliases: Aliases) -> dict[str, list[str]]:
    """Normalize aliases the same way as headers, so users can copy them verbatim from a file."""
    return {
        field: [clean_name(alias) for alias in names]
        for field, names in aliases.items()
    }


def map_fields_to_columns(
    columns: Sequence[str], aliases: Aliases = DEFAULT_ALIASES
) -> dict[str, str]:
    """Map each field to its source column, if any, using the first matching alias regardless of column order."""
    columns_by_name = dict(zip(clean_headers(columns), columns))
    mapping = {FALLBACK_FIELD: columns[0]} if columns else {}
    for field, names in normalize_aliases(aliases).items():
        if matches := [name for name in names if name in columns_by_name]:
            mapping[field] = columns_by_name[matches[0]]
    return mapping


def prune_unused_columns(
    raw: DataFrame, aliases: Aliases = DEFAULT_ALIASES, fields: Sequence[str] = ()
) -> DataFrame:
    """Drop columns that no job reads, such as free text, before an export is copied.

    Pass ``fields`` to keep only the fields that a particular job needs.
    """
    mapping = map_fields_to_columns(raw.columns, completed(aliases))
    used_columns = {*map(mapping.get, fields or mapping), "row_no", "received_at"}
    return raw.select(*[quoted(name) for name in raw.columns if name in used_columns])


def resolve_aliases(df: DataFrame, aliases: Aliases = DEFAULT_ALIASES) -> DataFrame:
    """Select the mapped columns and rename them to their canonical field names, leaving values unchanged."""
    mapping = map_fields_to_columns(df.columns, aliases)
    return df.select(*map(quoted, mapping.values())).toDF(*mapping)
