"""Layouts of the twelve input tables: their columns, data types and source header aliases."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from quaybook.functions.money import MONEY_TYPE, QUANTITY_TYPE

TEXT = "string"
DATE = "date"
TIMESTAMP = "timestamp_ntz"

# Layout name for a sheet that matches no known layout.
OTHER = "other"

# Optional struct column in which a conformed table keeps source columns that are not in its layout.
OTHER_COLUMNS = "other_columns"


@dataclass(frozen=True)
class Field:
    """A canonical column, mapped to the first of its ``headers`` present in the source table.

    ``further_names`` are fallback aliases that are too generic for exact-match layout detection. They are used
    once a table's layout is known, and for keyword matching.
    """

    name: str
    data_type: str
    headers: tuple[str, ...]
    required: bool
    further_names: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """All header aliases for the column, in priority order."""
        return self.headers + self.further_names


@dataclass(frozen=True)
class Layout:
    """The schema and header mapping for one type of input table.

    A sheet matches the layout when its headers match at least ``min_named`` of the fields.
    ``stand_ins`` maps a column to the fallback that jobs read when that column is missing entirely.
    """

    name: str
    fields: tuple[Field, ...]
    min_named: int = 3
    stand_ins: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The table's DDL schema; ``row_id`` is a unique sequence number in ingestion order."""
        return ", ".join(
            [
                "row_id bigint",
                *(f"{column.name} {column.data_type}" for column in self.fields),
            ]
        )

    def with_headers(self, headers: Mapping[str, tuple[str, ...]]) -> Layout:
        """Return a copy of this layout with the header aliases of the given columns overridden."""
        updated_fields = (
            (
                replace(column, headers=headers[column.name], further_names=())
                if column.name in headers
                else column
            )
            for column in self.fields
        )
        return replace(self, fields=tuple(updated_fields))

    def locate(self, headers: Sequence[str]) -> dict[str, str]:
        """Map canonical column names to source headers for a table known to have this layout.

        Columns are first matched on their canonical name or listed headers, ignoring case and spacing. The next
        pass also ignores accents and punctuation, so 'Echeance' needs no configuration. Both passes are then
        repeated with ``further_names``. Each header maps to at most one column.
        """
        mapping: dict[str, str] = {}
        for get_aliases in (
            lambda column: (column.name, *column.headers),
            lambda column: column.further_names,
        ):
            for key_fn in (header_key, _normalize_header):
                unmatched = {
                    key_fn(header): header
                    for header in reversed(headers)
                    if header not in mapping.values()
                }
                for column in self.fields:
                    keys = [
                        key
                        for key in map(key_fn, get_aliases(column))
                        if key and key in unmatched
                    ]
                    if keys and column.name not in mapping:
                        mapping[column.name] = unmatched.pop(keys[0])
        return mapping


def header_key(header: str) -> str:
    """Return a lookup key for a header by upper-casing it and collapsing whitespace."""
    return " ".join(header.upper().split())


def header_words(header: str) -> str:
    """Return a header's alphanumeric tokens, upper-cased, stripped of accents and joined by single spaces."""
    chars = unicodedata.normalize("NFD", header.upper())
    return " ".join(
        re.findall(
            "[A-Z0-9]+",
            "".join(char for char in chars if not unicodedata.combining(char)),
        )
    )


def _normalize_header(header: str) -> str:
    return "".join(filter(str.isalnum, unicodedata.normalize("NFD", header.upper())))


def _required_field(
    name: str, data_type: str, *headers: str, also: tuple[str, ...] = ()
) -> Field:
    return Field(name, data_type, headers, required=True, further_names=also)


def _optional_field(
    name: str, data_type: str, *headers: str, also: tuple[str, ...] = ()
) -> Field:
    return Field(name, data_type, headers, required=False, further_names=also)


# Layouts in priority order. Each column lists its French and English headers and its fallback aliases.
_LAYOUTS_BY_PRIORITY = (
    Layout(
        "ledger_notes",
        (
            _required_field(
                "doc_no",
                TEXT,
                "Numéro Facture",
                "Billing Document",
                also=("N° facture", "Invoice"),
            ),
            _required_field(
                "doc_type", TEXT, "Ord.Type", "Order Type", also=("Type commande",)
            ),
            _required_field("vessel", TEXT, "Navire", "Vessel", also=("Ship",)),
            _required_field("bl_date", DATE, "Date BL", "BL Date", also=("B/L date",)),
            _required_field(
                "amount",
                MONEY_TYPE,
                "Montant Facturée",
                "Montant Facture",
                also=("Net value", "Billed amount"),
            ),
            _required_field(
                "balance", MONEY_TYPE, "Solde Client", "Open Amount", also=("Solde",)
            ),
            _required_field(
                "created",
                DATE,
                "Date Création Facture",
                "Created On",
                also=("Date création",),
            ),
            _required_field(
                "client", TEXT, "Client Name", "Customer Name", also=("Nom client",)
            ),
            _optional_field("due_date", DATE, "Echéance", "Due Date"),
            _optional_field("paid_date", DATE, "Date Reglement 1", "Clearing Date"),
            _optional_field("run_date", DATE, "Report Run Date", "Date Extraction"),
            _optional_field("imo", TEXT, "Navir IMO", "IMO"),
            _optional_field(
                "sales_region",
                TEXT,
                "S.Grp.Description",
                "Sales Group",
                also=("Région",),
            ),
            _optional_field(
                "entity", TEXT, "Entité Description", "Company", also=("Entité",)
            ),
            _optional_field("currency", TEXT, "Devise", "Currency"),
        ),
    ),
    Layout(
        "claim_tracker",
        (
            _required_field(
                "vessel", TEXT, "Vessel", "Vessel Name", also=("Navire", "Ship")
            ),
            _required_field(
                "bl_text", TEXT, "B/L Date", "BL Date", also=("Date BL", "B/L", "BL")
            ),
            _required_field(
                "claim_type",
                TEXT,
                "Claims Type",
                "Claim Type",
                also=("Type", "Type de réclamation"),
            ),
            _required_field(
                "amount_text",
                TEXT,
                "Final Amount",
                "Montant Final",
                also=("Amount", "Montant"),
            ),
            _optional_field(
                "cited_text",
                TEXT,
                "DN/CN Number",
                "DN/CN Number/Status",
                also=("DN/CN", "Debit note", "N° DN/CN"),
            ),
            _optional_field(
                "status_text", TEXT, "Payment Status", "Statut", also=("Status",)
            ),
            _optional_field(
                "delivery_mode",
                TEXT,
                "Delivery Mode",
                "Incoterm",
                also=("Mode de vente",),
            ),
            _optional_field(
                "client", TEXT, "Receiver", "Buyer", also=("Client", "Customer")
            ),
            _optional_field("sales_region", TEXT, "Region", "Région"),
            _optional_field("product", TEXT, "Product", "Produit"),
            _optional_field(
                "sales_invoice",
                TEXT,
                "Invoice Number",
                "Sales Invoice",
                also=("Invoice", "Facture vente"),
            ),
            _optional_field("remark", TEXT, "Remark", "Remarks", also=("Commentaire",)),
            _optional_field("origin", TEXT, "Origin", "Origine", also=("Entité",)),
        ),
    ),
    Layout(
        "freight_invoices",
        (
            _required_field("vessel", TEXT, "Navire"),
            _required_field("bl_date", DATE, "Date BL"),
            _required_field("paid", MONEY_TYPE, "Montant demurrage payé"),
            _required_field("paid_date", DATE, "Date paiement"),
        ),
    ),
    Layout(
        "port_calls",
        (
            _required_field("vessel", TEXT, "Navire", "Vessel", also=("Ship",)),
            _optional_field("bl_date", DATE, "Date BL", "BL Date", also=("B/L date",)),
            _optional_field(
                "port",
                TEXT,
                "Port",
                "Port of Call",
                also=("Load port", "Discharge port"),
            ),
            _optional_field(
                "operation_type",
                TEXT,
                "Opération",
                "Operation",
                also=("Load/discharge", "Type"),
            ),
            _optional_field("incoterm", TEXT, "Incoterm", also=("Delivery mode",)),
            _optional_field(
                "quantity",
                QUANTITY_TYPE,
                "Quantité",
                "Quantity",
                also=("Qty", "Cargo qty"),
            ),
            _optional_field(
                "daily_rate",
                QUANTITY_TYPE,
                "Cadence (t/jour)",
                "Loading Rate",
                also=("Rate", "Discharge rate", "Cadence", "Rate t/day", "T/day"),
            ),
            _optional_field(
                "allowed_hours",
                QUANTITY_TYPE,
                "Laytime autorisé (h)",
                "Allowed Hours",
                also=("Laytime allowed", "Laytime allowed (h)", "Laytime (h)"),
            ),
            _optional_field(
                "notice_at",
                TIMESTAMP,
                "NOR tendue",
                "NOR Tendered",
                also=("NOR", "Notice of readiness"),
            ),
            _optional_field(
                "started_at",
                TIMESTAMP,
                "Début comptage",
                "Commenced",
                also=("Laytime commenced", "Time counting from", "Start"),
            ),
            _optional_field(
                "ended_at",
                TIMESTAMP,
                "Fin opérations",
                "Completed",
                also=("Operations completed", "End", "Completion"),
            ),
            _optional_field(
                "used_hours",
                QUANTITY_TYPE,
                "Temps utilisé (h)",
                "Time Used",
                also=("Time used (h)", "Laytime used", "Hours used"),
            ),
            _optional_field(
                "excepted_hours",
                QUANTITY_TYPE,
                "Exceptions (h)",
                "Deductions",
                also=("Exceptions", "Excepted time", "Time not counting"),
            ),
            _optional_field(
                "demurrage_rate",
                MONEY_TYPE,
                "Taux demurrage (USD/jour)",
                "Demurrage Rate",
                also=("Dem rate", "Taux demurrage", "Demurrage USD/day"),
            ),
            _optional_field(
                "despatch_rate",
                MONEY_TYPE,
                "Taux despatch (USD/jour)",
                "Despatch Rate",
                also=("Des rate", "Taux despatch"),
            ),
            _optional_field(
                "stated",
                MONEY_TYPE,
                "Montant payé/réclamé",
                "Amount Claimed",
                also=(
                    "Amount paid",
                    "Montant payé",
                    "Montant réclamé",
                    "Final amount",
                    "Amount",
                ),
            ),
            _optional_field("stated_by", TEXT, "Source", also=("Origine",)),
        ),
    ),
    Layout(
        "credit_letters",
        (
            _required_field(
                "lc_no",
                TEXT,
                "N° LC",
                "LC Number",
                also=("LC no", "L/C", "Documentary credit", "N° credoc", "Credoc"),
            ),
            _required_field(
                "client", TEXT, "Client", "Applicant", also=("Customer", "Buyer")
            ),
            _optional_field(
                "issuing_bank",
                TEXT,
                "Banque émettrice",
                "Issuing Bank",
                also=("Bank", "Banque"),
            ),
            _optional_field(
                "advising_bank",
                TEXT,
                "Banque notificatrice",
                "Advising Bank",
                also=("Confirming bank",),
            ),
            _required_field(
                "amount", MONEY_TYPE, "Montant", "LC Amount", also=("Amount", "Value")
            ),
            _optional_field("currency", TEXT, "Devise", "Currency"),
            _optional_field(
                "issued",
                DATE,
                "Date d'émission",
                "Issue Date",
                also=("Date of issue", "Date émission", "Issued"),
            ),
            _optional_field(
                "latest_shipment",
                DATE,
                "Date limite d'expédition",
                "Latest Shipment",
                also=("Latest shipment date", "Date limite expédition", "LSD"),
            ),
            _optional_field(
                "expiry",
                DATE,
                "Date d'expiration",
                "Expiry Date",
                also=("Expiry", "Date expiration", "Validity"),
            ),
            _optional_field("vessel", TEXT, "Navire", "Vessel"),
            _optional_field(
                "bl_date",
                DATE,
                "Date BL",
                "BL Date",
                also=("B/L date", "Shipment date"),
            ),
            _optional_field(
                "presented",
                DATE,
                "Date présentation documents",
                "Presentation Date",
                also=("Docs presented", "Date présentation", "Negotiation date"),
            ),
            _optional_field(
                "paid_date",
                DATE,
                "Date acceptation / paiement",
                "Payment Date",
                also=(
                    "Acceptance date",
                    "Date paiement",
                    "Maturity paid",
                    "Settlement date",
                ),
            ),
            _optional_field(
                "discrepancies",
                TEXT,
                "Réserves",
                "Discrepancies",
                also=("Discrepancy",),
            ),
            _optional_field(
                "fees",
                MONEY_TYPE,
                "Frais bancaires",
                "Bank Charges",
                also=("Fees", "Frais", "Charges"),
            ),
            _optional_field("status_text", TEXT, "Statut", "Status"),
            _optional_field("incoterm", TEXT, "Incoterm", "Incoterms"),
            _optional_field(
                "invoice_no",
                TEXT,
                "N° facture",
                "Invoice",
                also=("Billing document", "Facture"),
            ),
            _optional_field(
                "tenor",
                TEXT,
                "Tenor (j)",
                "Tenor",
                also=("Usance", "Payment terms", "Délai de paiement"),
            ),
        ),
    ),
    Layout(
        "complaints",
        (
            _optional_field(
                "complaint_no",
                TEXT,
                "N° réclamation",
                "Claim No",
                also=("Claim ID", "N° claim", "Ref", "Référence", "ID"),
            ),
            _required_field(
                "client",
                TEXT,
                "Client",
                "Customer",
                also=("Receiver", "Client name", "Buyer"),
            ),
            _optional_field("vessel", TEXT, "Navire", "Ship", also=("Vessel",)),
            _optional_field("bl_date", DATE, "Date BL", "BL Date", also=("B/L date",)),
            _optional_field("product", TEXT, "Produit", "Product", also=("Material",)),
            _optional_field(
                "complaint_type",
                TEXT,
                "Type",
                "Category",
                also=("Claim type", "Catégorie", "Nature", "Type de réclamation"),
            ),
            _optional_field("cause", TEXT, "Cause", "Root Cause", also=("Reason",)),
            _required_field(
                "received",
                DATE,
                "Date réception",
                "Date Received",
                also=("Received", "Opened", "Date ouverture", "Claim date"),
            ),
            _optional_field(
                "claimed",
                MONEY_TYPE,
                "Montant réclamé",
                "Claimed Amount",
                also=("Amount claimed", "Claim amount", "Amount"),
            ),
            _optional_field(
                "accepted",
                MONEY_TYPE,
                "Montant accepté",
                "Accepted Amount",
                also=("Settled amount", "Montant accordé", "Agreed"),
            ),
            _optional_field("status_text", TEXT, "Statut", "Status"),
            _optional_field(
                "closed_date",
                DATE,
                "Date clôture",
                "Closing Date",
                also=("Closed", "Date fermeture", "Settled date"),
            ),
            _optional_field(
                "handler_name",
                TEXT,
                "Gestionnaire",
                "Handler",
                also=("Owner", "Responsable", "Assigned to", "Analyst", "Chargé"),
            ),
            _optional_field(
                "action_text", TEXT, "Action", "Resolution", also=("Décision",)
            ),
            _optional_field(
                "comment_text",
                TEXT,
                "Commentaire",
                "Comment",
                also=("Remark", "Remarks"),
            ),
        ),
    ),
    Layout(
        "open_items",
        (
            _required_field(
                "client",
                TEXT,
                "Client",
                "Customer",
                also=("Name 1", "Client name", "Nom client", "Account", "Sold to"),
            ),
            _optional_field(
                "doc_no",
                TEXT,
                "N° document",
                "Document Number",
                also=("Document", "Billing document", "N° facture", "Numéro facture"),
            ),
            _optional_field(
                "doc_type",
                TEXT,
                "Type",
                "Document Type",
                also=("Doc. type", "Type commande descp"),
            ),
            _optional_field(
                "doc_date",
                DATE,
                "Date document",
                "Posting Date",
                also=(
                    "Document date",
                    "Date",
                    "Date création facture",
                    "Baseline date",
                ),
            ),
            _optional_field(
                "due_date", DATE, "Échéance", "Net Due Date", also=("Due date",)
            ),
            _required_field(
                "amount",
                MONEY_TYPE,
                "Montant",
                "Open Amount",
                also=(
                    "Amount in local currency",
                    "Amount",
                    "Solde client",
                    "Amount in doc. curr.",
                ),
            ),
            _optional_field(
                "currency", TEXT, "Devise", "Currency", also=("Document currency",)
            ),
            _optional_field("reference_text", TEXT, "Référence", "Assignment"),
            _optional_field("vessel", TEXT, "Navire", "Vessel"),
            _optional_field(
                "item_text", TEXT, "Texte", "Item Text", also=("Text", "Libellé")
            ),
        ),
        stand_ins={"doc_date": "due_date", "due_date": "doc_date"},
    ),
    Layout(
        "payments",
        (
            _required_field(
                "invoice_no",
                TEXT,
                "N° facture",
                "Invoice",
                also=("Reference", "Billing document", "Assignment"),
            ),
            _optional_field(
                "paid",
                MONEY_TYPE,
                "Montant réglé",
                "Amount Paid",
                also=(
                    "Cleared amount",
                    "Montant règlement",
                    "Montant reglement 1",
                    "Payment",
                ),
            ),
            _optional_field(
                "paid_date",
                DATE,
                "Date règlement",
                "Clearing Date",
                also=("Date reglement 1", "Payment date"),
            ),
            _optional_field(
                "balance",
                MONEY_TYPE,
                "Solde",
                "Open Amount",
                also=("Solde client", "Amount in local currency"),
            ),
        ),
    ),
    Layout(
        "invoices",
        (
            _required_field(
                "invoice_no",
                TEXT,
                "N° facture",
                "Billing Document",
                also=("Invoice", "Facture", "Numéro facture"),
            ),
            _optional_field(
                "delivery_no",
                TEXT,
                "N° livraison",
                "Delivery",
                also=("Livraison", "Reference", "Reference document"),
            ),
            _optional_field(
                "order_no",
                TEXT,
                "N° commande",
                "Sales Document",
                also=("Order", "Commande", "Sales order"),
            ),
            _optional_field(
                "invoice_date",
                DATE,
                "Date facture",
                "Billing Date",
                also=("Invoice date", "Date création facture"),
            ),
            _required_field(
                "amount",
                MONEY_TYPE,
                "Montant",
                "Net Value",
                also=("Amount", "Montant facturée", "Total"),
            ),
            _optional_field(
                "due_date", DATE, "Échéance", "Due Date", also=("Net due date",)
            ),
            _optional_field(
                "client",
                TEXT,
                "Client",
                "Payer",
                also=("Customer", "Sold-to party", "Client name"),
            ),
            _optional_field("currency", TEXT, "Devise", "Currency"),
        ),
    ),
    Layout(
        "deliveries",
        (
            _optional_field(
                "delivery_no",
                TEXT,
                "N° livraison",
                "Delivery",
                also=("Livraison", "Delivery no", "Outbound delivery"),
            ),
            _required_field(
                "order_no",
                TEXT,
                "N° commande",
                "Sales Document",
                also=("Order", "Commande", "Sales order", "Reference document"),
            ),
            _required_field("vessel", TEXT, "Navire", "Vessel", also=("Ship",)),
            _required_field(
                "bl_date",
                DATE,
                "Date BL",
                "Goods Issue Date",
                also=("B/L date", "BL date", "Actual GI date"),
            ),
            _optional_field(
                "delivered_qty",
                QUANTITY_TYPE,
                "Quantité livrée",
                "Delivery Quantity",
                also=("Quantity", "Qty loaded", "Quantité chargée", "Quantité"),
            ),
            _optional_field(
                "port",
                TEXT,
                "Port",
                "Destination",
                also=("Discharge port", "Port of loading"),
            ),
        ),
    ),
    Layout(
        "sales_orders",
        (
            _required_field(
                "order_no",
                TEXT,
                "N° commande",
                "Sales Document",
                also=("Order", "Commande", "N° cde", "Sales order"),
            ),
            _required_field(
                "client",
                TEXT,
                "Client",
                "Sold-To Party",
                also=("Customer", "Client name", "Nom client", "Sold to"),
            ),
            _optional_field(
                "contract",
                TEXT,
                "Contrat",
                "Contract",
                also=("PO number", "Purchase order"),
            ),
            _optional_field(
                "product",
                TEXT,
                "Produit",
                "Material",
                also=("Product", "Description produit", "Material description"),
            ),
            _optional_field(
                "ordered_qty",
                QUANTITY_TYPE,
                "Quantité commandée",
                "Order Quantity",
                also=("Quantity", "Quantité", "Qty"),
            ),
            _optional_field(
                "incoterm",
                TEXT,
                "Incoterm",
                "Incoterms",
                also=("Delivery mode", "Mode de vente"),
            ),
            _optional_field(
                "unit_price",
                QUANTITY_TYPE,
                "Prix unitaire",
                "Net Price",
                also=("Unit price", "Prix"),
            ),
            _optional_field(
                "currency", TEXT, "Devise", "Currency", also=("Doc. currency",)
            ),
            _optional_field(
                "order_date",
                DATE,
                "Date commande",
                "Document Date",
                also=("Created on",),
            ),
        ),
    ),
    Layout(
        "monthly_sales",
        (
            _required_field(
                "sales_month", TEXT, "Mois", "Month", also=("Period", "Période")
            ),
            _required_field(
                "amount",
                MONEY_TYPE,
                "Montant",
                "Revenue",
                also=("Amount", "Net value", "CA"),
            ),
            _optional_field("client", TEXT, "Client", "Customer"),
        ),
        min_named=2,
    ),
)

LAYOUTS = {layout.name: layout for layout in _LAYOUTS_BY_PRIORITY}
