"""SQL building blocks shared by the reference queries (DuckDB dialect).

The reference queries restate each job in plain SQL over the landed
tables, so tests can check the Spark plans against an independent engine.
"""

from __future__ import annotations

from urbanflux import config as C


def half_even(num: str, den: str) -> str:
    """Exact integer ``num / den`` rounded half to even (null unless den > 0)."""
    r = f"(((({num}) % ({den})) + ({den})) % ({den}))"
    q = f"((({num}) - {r}) // ({den}))"
    return (f"(CASE WHEN ({den}) > 0 THEN {q} + CASE WHEN 2 * {r} > ({den}) THEN 1 "
            f"WHEN 2 * {r} = ({den}) THEN (({q}) % 2 + 2) % 2 ELSE 0 END END)")


def haversine(lat: str, lon: str, clat: float, clon: float) -> str:
    a = (f"(pow(sin(radians({clat} - ({lat})) / 2), 2) + cos(radians({lat})) * cos(radians({clat})) "
         f"* pow(sin(radians({clon} - ({lon})) / 2), 2))")
    return f"(2 * {C.EARTH_RADIUS_KM} * atan2(sqrt({a}), sqrt(1 - {a})))"


def nearest_city(lat: str, lon: str) -> str:
    cands = ", ".join(
        f"{{'d': {haversine(lat, lon, clat, clon)}, 'o': {i}, 'c': '{name}'}}"
        for i, (name, clat, clon) in enumerate(C.CITY_CENTRES))
    return (f"(CASE WHEN ({lat}) IS NULL OR ({lon}) IS NULL OR ({lat}) < -90 OR ({lat}) > 90 "
            f"OR ({lon}) < -180 OR ({lon}) > 180 THEN 'unknown' "
            f"ELSE coalesce(list_min(list_filter([{cands}], lambda x: x.d <= {C.CITY_RADIUS_KM})).c, 'unknown') END)")


def city_in_text(text: str) -> str:
    whens = " ".join(f"WHEN contains(lower({text}), '{name}') THEN '{name}'" for name, _, _ in C.CITY_CENTRES)
    return f"(CASE {whens} END)"


def unquote(token: str) -> str:
    return (f"(CASE WHEN starts_with({token}, '\"') AND ends_with({token}, '\"') AND length({token}) >= 2 "
            f"THEN replace(substr({token}, 2, length({token}) - 2), '\"\"', '\"') ELSE {token} END)")


def strip_ws(text: str) -> str:
    return f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"


def zero_pad(text: str, width: int) -> str:
    return f"(CASE WHEN length({text}) < {width} THEN lpad({text}, {width}, '0') ELSE {text} END)"


def integer_field(group: str, index: int) -> str:
    f = f"string_split({group}, ',')[{index + 1}]"
    return f"(CASE WHEN regexp_matches({f}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST({strip_ws(f)} AS BIGINT) END)"


def rint(x: str, decimals: int) -> str:
    scale = 10 ** decimals
    return f"(round_even(({x}) * {scale}.0, 0) / {scale}.0)"


def safe_corr(x: str, y: str) -> str:
    """Pearson correlation, null for fewer than two pairs or a constant variable."""
    return (f"(CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END)")


def case_map(expr: str, mapping: dict, quote_values: bool = True) -> str:
    def v(x):
        return f"'{x}'" if quote_values and isinstance(x, str) else repr(float(x)) if isinstance(x, (int, float)) else str(x)
    whens = " ".join(f"WHEN {expr} = '{k}' THEN {v(val)}" for k, val in mapping.items())
    return f"(CASE {whens} END)"
