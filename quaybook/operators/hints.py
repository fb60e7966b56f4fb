"""Heuristics that infer an unknown sheet's column roles, candidate join keys and business families."""

from pyspark.sql import DataFrame

from quaybook.functions.lists import joined
from quaybook.functions.sql import all_matching_labels, first_matching_label
from quaybook.functions.text import (
    contains_any,
    normalize_text,
    regex_matches,
    with_word_boundaries,
    with_trailing_word_boundary,
)
from quaybook.relational.frames import aggregate, with_columns
from quaybook.sources.inbox import cells

# Header regex patterns for each column role; the first matching role takes precedence.
COLUMN_ROLES = {
    "vessel": ("VESSEL", "NAVIRE", with_trailing_word_boundary("SHIP")),
    "bl_date": ("BL DATE", "B/L DATE", "DATE BL"),
    "date": ("DATE", "ÉCHÉANCE", "ÉCHEANCE", "ECHEANCE", "CREATED", "DUE"),
    "amount": ("AMOUNT", "MONTANT", "VALUE", "SOLDE", "PRICE", "PRIX", "TOTAL"),
    "document": (
        "BILLING",
        "DNCN",
        "DN/CN",
        "DEBIT NOTE",
        "CREDIT NOTE",
        "INVOICE",
        "FACTURE",
    ),
    "client": ("RECEIVER", "CLIENT", "CUSTOMER", "BUYER", "SOLD TO"),
    "type": ("TYPE", "CLAIM", "PROCESS"),
    "status": ("STATUS", "STATUT", "PAYMENT"),
    "region": ("REGION", "RÉGION", r"S\.GRP", "GROUP", "OFFICE", "PAYS", "COUNTRY"),
    "product": ("PRODUCT", "PRODUIT", "MATERIAL"),
    "imo": (with_word_boundaries("IMO"),),
    "incoterm": ("DELIVERY MODE", "INCOTERM", "MODE DE VENTE"),
}

# Keywords for each business family, matched against every cell of a sheet.
FAMILY_KEYWORDS = {
    "demdesp": ("DEMURRAGE", "DESPATCH", "DEM-DESP", "DEMDESP", "ZDS", "ZDP"),
    "priceadj": (
        "PRICE ADJ",
        "DISCOUNT",
        "REMISE",
        "LC CHARGE",
        "DEAD FREIGHT",
        "MARGIN SHARE",
        "TROP PERCU",
    ),
    "billing": ("ORD.TYPE", "ORDTYPE", "BILLING", "NUMÉRO FACTURE", "SOLDE CLIENT"),
    "freight": ("ARMATEUR", "SHIPOWNER", "LAYTIME", "FREIGHT INVOICE", "FACTURE FRET"),
}

# Candidate join keys and the column roles each one requires.
_CANDIDATE_KEYS = {
    "voyage": "array_contains(roles, 'vessel') AND arrays_overlap(roles, array('bl_date', 'date'))",
    "document": "array_contains(roles, 'document')",
    "client_period": "array_contains(roles, 'client') AND array_contains(roles, 'date')",
}


def infer_column_roles(rows: DataFrame) -> DataFrame:
    """Return each header of the decoded sheets with the column role inferred from its name."""
    headers = with_columns(
        cells(rows.filter("row_no = 1")),
        header="cell_text",
        header_key=normalize_text("cell_text"),
    )
    return headers.selectExpr(
        "file_id",
        "sheet_pos",
        "col_no",
        "header",
        f"{_column_role_expr('header_key')} AS column_role",
    )


def infer_sheet_hints(rows: DataFrame) -> DataFrame:
    """Infer each decoded sheet's ``candidate_keys`` from its headers and its ``families`` from all its cells."""
    roles_expr = f"transform(transform(cells, cell -> {normalize_text('cell')}), header -> {_column_role_expr('header')})"
    row_features = rows.filter("problem IS NULL").selectExpr(
        "file_id",
        "sheet_pos",
        f"IF(row_no = 1, {roles_expr}, NULL) AS roles",
        r"upper(concat_ws('\n', cells)) AS words",
    )
    key_conditions = {
        key: f"bool_or({has_roles})" for key, has_roles in _CANDIDATE_KEYS.items()
    }
    family_conditions = {
        family: f"bool_or({contains_any('words', keywords)})"
        for family, keywords in FAMILY_KEYWORDS.items()
    }
    return aggregate(
        row_features,
        ["file_id", "sheet_pos"],
        candidate_keys=joined(all_matching_labels(key_conditions)),
        families=joined(all_matching_labels(family_conditions)),
    )


def _column_role_expr(header_key: str) -> str:
    return first_matching_label(
        {
            role: regex_matches(header_key, "|".join(patterns))
            for role, patterns in COLUMN_ROLES.items()
        }
    )
