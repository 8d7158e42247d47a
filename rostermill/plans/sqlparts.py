"""Reference SQL fragments (DuckDB dialect) used to state what some queries return.

These restate the normalizers in plain SQL, independently of the Spark
expressions, so the two can be compared on the same tables. Each function
returns an SQL expression over the SQL expression it is given.
"""

from __future__ import annotations

SPACE = r"[\t\n\x{000B}\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
NOT_SPACE_OR_AT = r"[^\t\n\x{000B}\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}@]"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def blank_null(x: str) -> str:
    return f"nullif({trim(x)}, '')"


def fold(x: str) -> str:
    return f"translate(strip_accents({x}), 'đĐ', 'dD')"


def base(x: str) -> str:
    return f"trim(regexp_replace(lower({fold(x)}), '[^a-z0-9]+', ' ', 'g'))"


def person(x: str) -> str:
    return f"nullif({base(x)}, '')"


def sorted_tokens(x: str) -> str:
    return f"array_to_string(list_sort(string_split({x}, ' ')), ' ')"


def company(x: str) -> str:
    b = base(x)
    no_prefix = (f"trim(regexp_replace({b}, '^(cong ty|cty)( (co phan|cp|tnhh|trach nhiem huu han|mtv|lien doanh))*\\s*',"
                 " ''))")
    suffix = ("regexp_replace(" + no_prefix + ", '( (inc|incorporated|llc|ltd|limited|corp|corporation|co|company|jsc|"
              "plc|gmbh|sa|ag|group|holdings))+$', '')")
    return f"(CASE WHEN {b} = '' THEN NULL WHEN {suffix} = '' THEN {b} ELSE {suffix} END)"


def email(x: str) -> str:
    e = f"lower({trim(x)})"
    local = f"split_part({e}, '@', 1)"
    dom = f"split_part({e}, '@', 2)"
    gl = f"replace(split_part({local}, '+', 1), '.', '')"
    valid = f"regexp_full_match({e}, '{NOT_SPACE_OR_AT}+@{NOT_SPACE_OR_AT}+\\.{NOT_SPACE_OR_AT}{{2,}}')"
    return (f"(CASE WHEN NOT coalesce({valid}, false) THEN NULL "
            f"WHEN {dom} IN ('gmail.com', 'googlemail.com') THEN (CASE WHEN {gl} = '' THEN NULL ELSE {gl} || '@gmail.com' END) "
            f"ELSE {e} END)")


def domain_type(x: str) -> str:
    n = email(x)
    return (f"(CASE WHEN {n} IS NULL THEN 'none' WHEN split_part({n}, '@', 2) IN "
            f"('gmail.com','yahoo.com','outlook.com','hotmail.com','icloud.com') THEN 'free' ELSE 'company' END)")


def phone_valid(x: str) -> str:
    t = trim(x)
    cleaned = f"regexp_replace({t}, '[\\s\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{FEFF}}./()\\-]', '', 'g')"
    digits = (f"(CASE WHEN starts_with({cleaned}, '+84') THEN '0' || substr({cleaned}, 4) "
              f"WHEN starts_with({cleaned}, '+') THEN NULL ELSE {cleaned} END)")
    return (f"(CASE WHEN {x} IS NULL OR {t} = '' THEN NULL "
            f"WHEN regexp_matches({t}, '\\pL') THEN false "
            f"WHEN {digits} IS NULL THEN false "
            f"ELSE regexp_full_match({digits}, '0[35789][0-9]{{8}}|02[0-9]{{9}}') END)")


def company_size(x: str) -> str:
    run = f"regexp_extract({x}, '[0-9][0-9.,]*', 0)"
    digits = f"regexp_replace({run}, '[.,]', '', 'g')"
    return f"(CASE WHEN {digits} = '' THEN NULL ELSE TRY_CAST({digits} AS INTEGER) END)"


def escape_cell(x: str) -> str:
    t = f"coalesce(CAST({x} AS VARCHAR), '')"
    n = f"(CASE WHEN left({t}, 1) IN ('=', '+', '-', '@') THEN '''' || {t} ELSE {t} END)"
    return (f"(CASE WHEN regexp_matches({n}, '[,\"\\r\\n]') THEN '\"' || replace({n}, '\"', '\"\"') || '\"' "
            f"ELSE {n} END)")


def trigram_set(x: str) -> str:
    return (f"list_distinct(flatten(list_transform(list_filter(string_split({x}, ' '), lambda w: w <> ''), "
            f"lambda w: list_transform(range(1, length(w) + 2), lambda i: substr('  ' || w || ' ', i, 3)))))")


def jaccard(a: str, b: str) -> str:
    inter = f"length(list_intersect({a}, {b}))"
    return (f"(CASE WHEN {a} IS NULL OR {b} IS NULL OR length({a}) + length({b}) - {inter} = 0 THEN 0.0 "
            f"ELSE {inter} / (length({a}) + length({b}) - {inter}) END)")


def pair_hash(a: str, b: str) -> str:
    return f"sha256(least({a}, {b}) || ':' || greatest({a}, {b}))"
