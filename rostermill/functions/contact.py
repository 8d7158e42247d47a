"""Email, phone and company-size normalizers as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostermill.functions.text import UNICODE_SPACE_CLASS, js_trim

# Valid address shape: something without white space or '@', an '@', a domain
# with a dot followed by at least two more characters.
_NOT_SPACE_OR_AT = "[^" + UNICODE_SPACE_CLASS[1:-1] + "@]"
EMAIL_PATTERN = f"^{_NOT_SPACE_OR_AT}+@{_NOT_SPACE_OR_AT}+\\.{_NOT_SPACE_OR_AT}{{2,}}$"

# Domains whose local part ignores dots and '+tags'; both map to gmail.com.
GMAIL_DOMAINS = ("gmail.com", "googlemail.com")

# Free-mail providers: an address there says nothing about the employer.
FREE_MAIL_DOMAINS = ("gmail.com", "yahoo.com", "outlook.com", "hotmail.com", "icloud.com")


def normalize_email(c: Column) -> Column:
    """Dedupe key of an email address, or null when it is not a valid address.

    Trim all Unicode white space, lowercase, validate the shape. For gmail and
    googlemail the domain becomes gmail.com, the local part is cut at its first
    '+' and loses its dots; an empty local part gives null.
    """
    e = F.lower(js_trim(c))
    local = F.substring_index(e, "@", 1)
    domain = F.substring_index(e, "@", -1)
    gmail_local = F.replace(F.substring_index(local, "+", 1), F.lit("."), F.lit(""))
    gmail = F.when(gmail_local != "", F.concat(gmail_local, F.lit("@gmail.com")))
    return F.when(e.rlike(EMAIL_PATTERN), F.when(domain.isin(*GMAIL_DOMAINS), gmail).otherwise(e))


def email_domain(c: Column) -> Column:
    """Domain of the normalized address, null when the address is invalid or null."""
    n = normalize_email(c)
    return F.when(n.isNotNull(), F.substring_index(n, "@", -1))


def email_domain_type(c: Column) -> Column:
    """'none' without a valid address, 'free' for free-mail domains, else 'company'."""
    d = email_domain(c)
    return F.when(d.isNull(), "none").when(d.isin(*FREE_MAIL_DOMAINS), "free").otherwise("company")


def is_company_domain(c: Column) -> Column:
    return email_domain_type(c) == "company"


# Vietnamese numbering plan used to validate phones: national numbers of ten
# digits starting 03, 05, 07, 08, 09 (mobile) or eleven digits starting 02
# (fixed line). '+84' is the country prefix.
VN_MOBILE_PATTERN = "^0[35789][0-9]{8}$"
VN_FIXED_PATTERN = "^02[0-9]{9}$"


def phone_valid(c: Column) -> Column:
    """Whether a phone is a valid Vietnamese number; null for a blank phone.

    Letters make it invalid. Spaces, dots, dashes, slashes and parentheses are
    dropped; a leading '+84' becomes a leading 0, any other '+' prefix is a
    foreign number and outside the supported plan.
    """
    t = js_trim(c)
    cleaned = F.regexp_replace(t, "[" + UNICODE_SPACE_CLASS[1:-1] + "./()\\-]", "")
    intl = cleaned.startswith("+")
    national = F.when(cleaned.startswith("+84"), F.concat(F.lit("0"), F.substring(cleaned, 4, 1 << 20)))
    digits = F.when(intl, national).otherwise(cleaned)
    valid_digits = digits.rlike(VN_MOBILE_PATTERN) | digits.rlike(VN_FIXED_PATTERN)
    return (
        F.when(c.isNull() | (t == ""), F.lit(None).cast("boolean"))
        .when(t.rlike("\\p{L}"), F.lit(False))
        .when(intl & ~cleaned.startswith("+84"), F.lit(False))
        .otherwise(F.coalesce(valid_digits, F.lit(False)))
    )


def parse_company_size(c: Column) -> Column:
    """Head count from free text: first run of ASCII digits with '.' or ',', separators removed.

    '1,500 nhân sự' -> 1500, '50-200' -> 50, '1.5k' -> 15; no digits or a value
    past the integer range -> null.
    """
    run = F.regexp_extract(c, "[0-9][0-9.,]*", 0)
    digits = F.regexp_replace(run, "[.,]", "")
    return F.when(digits != "", digits.try_cast("int"))
