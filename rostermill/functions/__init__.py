"""Native column functions: normalizers, validators, hashes, similarity, CSV cells."""

from rostermill.functions.contact import (
    FREE_MAIL_DOMAINS,
    email_domain,
    email_domain_type,
    is_company_domain,
    normalize_email,
    parse_company_size,
    phone_valid,
)
from rostermill.functions.csv_cells import bool_text, csv_line, escape_csv_cell, iso_timestamp
from rostermill.functions.hashing import email_lead_id, pair_hash, row_lead_id, source_id, uuid_from_text
from rostermill.functions.text import (
    base_normalize,
    blank_to_null,
    ellipsize,
    fold_diacritics,
    fold_for_match,
    js_trim,
    normalize_company,
    normalize_person_name,
    sort_name_tokens,
)
from rostermill.functions.trigram import candidate_tier, jaccard, trigram_similarity, trigrams

__all__ = [
    "FREE_MAIL_DOMAINS", "base_normalize", "blank_to_null", "bool_text",
    "candidate_tier", "csv_line", "ellipsize", "email_domain",
    "email_domain_type", "email_lead_id", "escape_csv_cell", "fold_diacritics", "fold_for_match",
    "is_company_domain", "iso_timestamp", "jaccard", "js_trim", "normalize_company",
    "normalize_email", "normalize_person_name", "pair_hash", "parse_company_size",
    "phone_valid", "row_lead_id", "sort_name_tokens", "source_id",
    "trigram_similarity", "trigrams", "uuid_from_text",
]
