"""Expected-result SQL (DuckDB dialect) stating what jobs return.

Each ``<job>.sql`` file computes, over the input tables registered as views
under their own names, the rows its job of the same name returns; tests run
it in DuckDB and compare. Shared pieces are written once and spliced in:

* ``@PARSE(col)@``           the pickup/dropoff text parse (null when invalid);
* ``@USABLE(src, name)@``    CTEs ``<name>_parsed`` and ``<name>``: one row per
  trip_id with a parsed pickup and both coordinates, with hours, weekday, slot;
* ``@ZONES(trips, name)@``   CTEs ``<name>_c0`` .. ``<name>_c30`` (centroids
  after each k-means round, k = 80, first-k seeds) and ``<name>`` (the trips
  with the zone of their nearest final centroid);
* ``@SCORES(counts; alphas)@`` the naive Bayes scores of every zone for all
  84 (slot, weekday) cells, from a (zone, slot, weekday, n) count relation;
* ``@ROUNDSTATS(trips, name)@``, ``@FIXEDPOINT(name)@`` and ``@DESCENT(rows, name)@``
  per-round statistics of a zone fit, its first unchanged round, and ten rounds of
  gradient descent.

The k-means chain is written out round by round because SQL has no loop; each
round is a materialised CTE so rounds are computed once.
"""

from __future__ import annotations

import re
from importlib import resources

K = 80
ROUNDS = 30

_PARSE = """(CASE
  WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
    THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}(:\\d{{2}})?')
    THEN coalesce(try_strptime({t}, '%m/%d/%Y %H:%M:%S'), try_strptime({t}, '%m/%d/%Y %H:%M'))
END)"""


def parse(col: str) -> str:
    """SQL expression parsing trip time text in either layout."""
    return _PARSE.format(t=col)


def usable(src: str, name: str) -> str:
    """CTEs for the usable trips of a trip table (one row per trip_id)."""
    return f"""{name}_parsed AS (
  SELECT trip_id, pickup_longitude AS lon, pickup_latitude AS lat,
         {parse('lpep_pickup_datetime')} AS ts
  FROM {src}
),
{name} AS MATERIALIZED (
  SELECT DISTINCT ON (trip_id) trip_id, lon, lat,
         hour(ts) + minute(ts) / 60.0 AS hours,
         dayname(ts) AS weekday,
         CAST(hour(ts) // 2 + 1 AS INTEGER) AS slot
  FROM {name}_parsed
  WHERE ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
  ORDER BY trip_id
)"""


def _nearest(point: str, cents: str) -> str:
    d = f"sqrt(({point}.lat - {cents}.lat) * ({point}.lat - {cents}.lat) + ({point}.lon - {cents}.lon) * ({point}.lon - {cents}.lon))"
    return f"min_by({cents}.zone, ({d}, {cents}.zone))"


def zones(trips: str, name: str, k: int = K, rounds: int = ROUNDS) -> str:
    """CTEs for a k-means zone fit over ``trips`` and the zoned trips."""
    parts = [
        f"""{name}_c0 AS MATERIALIZED (
  SELECT CAST(row_number() OVER (ORDER BY trip_id) AS BIGINT) AS zone, lat, lon
  FROM (SELECT trip_id, lat, lon FROM {trips} ORDER BY trip_id LIMIT {k})
)"""
    ]
    for r in range(1, rounds + 1):
        parts.append(
            f"""{name}_a{r} AS MATERIALIZED (
  SELECT t.trip_id, {_nearest('t', 'c')} AS zone
  FROM {trips} t CROSS JOIN {name}_c{r - 1} c GROUP BY t.trip_id
),
{name}_c{r} AS MATERIALIZED (
  SELECT c.zone, coalesce(m.lat, c.lat) AS lat, coalesce(m.lon, c.lon) AS lon
  FROM {name}_c{r - 1} c LEFT JOIN (
    SELECT a.zone, avg(t.lat) AS lat, avg(t.lon) AS lon
    FROM {name}_a{r} a JOIN {trips} t USING (trip_id) GROUP BY a.zone
  ) m USING (zone)
)"""
        )
    parts.append(
        f"""{name}_final AS MATERIALIZED (
  SELECT t.trip_id, {_nearest('t', 'c')} AS zone
  FROM {trips} t CROSS JOIN {name}_c{rounds} c GROUP BY t.trip_id
),
{name} AS MATERIALIZED (
  SELECT t.*, f.zone FROM {trips} t JOIN {name}_final f USING (trip_id)
)"""
    )
    return ",\n".join(parts)


def scores(counts: str, alphas: str) -> str:
    """Scores of zones 1..80 for the 84 cells and each alpha in ``alphas`` (a SQL list)."""
    return f"""(
  WITH nz AS (SELECT zone, sum(n) AS n FROM {counts} GROUP BY zone),
  nzs AS (SELECT zone, slot, sum(n) AS n FROM {counts} GROUP BY zone, slot),
  nzw AS (SELECT zone, weekday, sum(n) AS n FROM {counts} GROUP BY zone, weekday),
  tot AS (SELECT sum(n) AS n_all, count(DISTINCT slot) AS v_slot, count(DISTINCT weekday) AS v_wd FROM {counts}),
  grid AS (
    SELECT CAST(z AS BIGINT) AS zone, CAST(s AS INTEGER) AS slot, w AS weekday, CAST(a AS DOUBLE) AS alpha
    FROM range(1, {K} + 1) t1(z), range(1, 13) t2(s),
         (SELECT unnest(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday']) AS w) t3,
         (SELECT unnest({alphas}) AS a) t4
  )
  SELECT g.alpha, g.slot, g.weekday, g.zone,
         (CAST(coalesce(nz.n, 0) AS DOUBLE) / tot.n_all)
         * ((coalesce(nzs.n, 0) + g.alpha) / (coalesce(nz.n, 0) + g.alpha * tot.v_slot))
         * ((coalesce(nzw.n, 0) + g.alpha) / (coalesce(nz.n, 0) + g.alpha * tot.v_wd)) AS score
  FROM grid g CROSS JOIN tot
  LEFT JOIN nz ON nz.zone = g.zone
  LEFT JOIN nzs ON nzs.zone = g.zone AND nzs.slot = g.slot
  LEFT JOIN nzw ON nzw.zone = g.zone AND nzw.weekday = g.weekday
)"""


def round_stats(trips: str, name: str, k: int = K, rounds: int = ROUNDS) -> str:
    """CTEs ``<name>_s0`` .. ``<name>_s<rounds>`` (nearest zone and squared distance of
    every trip under the centroids after each round, from ``@ZONES(trips, name)@``) and
    ``<name>_history`` (round, objective, empty_zones, moved)."""
    parts = []
    for r in range(rounds + 1):
        d = "sqrt((t.lat - c.lat) * (t.lat - c.lat) + (t.lon - c.lon) * (t.lon - c.lon))"
        sq = "(t.lat - c.lat) * (t.lat - c.lat) + (t.lon - c.lon) * (t.lon - c.lon)"
        parts.append(
            f"""{name}_s{r} AS MATERIALIZED (
  SELECT t.trip_id, min_by(c.zone, ({d}, c.zone)) AS zone, min_by({sq}, ({d}, c.zone)) AS sq
  FROM {trips} t CROSS JOIN {name}_c{r} c GROUP BY t.trip_id
)"""
        )
    rows = []
    for r in range(rounds + 1):
        moved = (
            "CAST(NULL AS BIGINT)"
            if r == 0
            else f"(SELECT count(*) FROM {name}_s{r} a JOIN {name}_s{r - 1} b USING (trip_id) WHERE a.zone <> b.zone)"
        )
        rows.append(
            f"SELECT {r} AS round, (SELECT sum(sq) FROM {name}_s{r}) AS objective, "
            f"{k} - (SELECT count(DISTINCT zone) FROM {name}_s{r}) AS empty_zones, {moved} AS moved"
        )
    parts.append(f"{name}_history AS (\n  " + "\n  UNION ALL ".join(rows) + "\n)")
    return ",\n".join(parts)


def fixed_point_round(name: str, rounds: int = ROUNDS) -> str:
    """SQL expression: the first round that left every centroid unchanged, else ``rounds``."""
    checks = [
        f"SELECT {r} AS r WHERE NOT EXISTS (SELECT 1 FROM {name}_c{r} a JOIN {name}_c{r - 1} b USING (zone) "
        f"WHERE a.lat <> b.lat OR a.lon <> b.lon)"
        for r in range(1, rounds + 1)
    ]
    return f"(SELECT coalesce(min(r), {rounds}) FROM (" + " UNION ALL ".join(checks) + "))"


def descent(rows: str, name: str, rounds: int = 10, step: float = 0.0001) -> str:
    """CTEs ``<name>_t0`` .. ``<name>_t<rounds>`` (theta after each round of full-batch
    gradient descent on ``rows`` with columns y, lon, lat, hours) and ``<name>`` (round,
    theta and mean log loss at it)."""
    parts = [f"{name}_t0 AS (SELECT 3.0::DOUBLE AS b, 0.02::DOUBLE AS w1, 0.02::DOUBLE AS w2, 0.02::DOUBLE AS w3)"]
    m = "(b + w1 * lon + w2 * lat + w3 * hours)"
    for r in range(1, rounds + 1):
        parts.append(
            f"""{name}_t{r} AS MATERIALIZED (
  SELECT b - ({step} / count(*)) * sum(1 / (1 + exp(-{m})) - y) AS b,
         w1 - ({step} / count(*)) * sum((1 / (1 + exp(-{m})) - y) * lon) AS w1,
         w2 - ({step} / count(*)) * sum((1 / (1 + exp(-{m})) - y) * lat) AS w2,
         w3 - ({step} / count(*)) * sum((1 / (1 + exp(-{m})) - y) * hours) AS w3
  FROM {rows} CROSS JOIN {name}_t{r - 1} GROUP BY b, w1, w2, w3
)"""
        )
    loss = f"avg(greatest({m}, 0) + ln(1 + exp(-abs({m}))) - y * {m})"
    rows_sql = [
        f"SELECT {r} AS round, b AS intercept, w1 AS w_lon, w2 AS w_lat, w3 AS w_hours, {loss} AS log_loss "
        f"FROM {rows} CROSS JOIN {name}_t{r} GROUP BY b, w1, w2, w3"
        for r in range(rounds + 1)
    ]
    parts.append(f"{name} AS (\n  " + "\n  UNION ALL ".join(rows_sql) + "\n)")
    return ",\n".join(parts)


_TOKEN = re.compile(r"@(PARSE|USABLE|ZONES|SCORES|ROUNDSTATS|FIXEDPOINT|DESCENT)\(([^)]*)\)@")


def _expand(text: str) -> str:
    def sub(m: re.Match) -> str:
        kind = m.group(1)
        args = [a.strip() for a in m.group(2).split(";")] if kind == "SCORES" else [a.strip() for a in m.group(2).split(",")]
        if kind == "PARSE":
            return parse(*args)
        if kind == "USABLE":
            return usable(*args)
        if kind == "ZONES":
            return zones(*args)
        if kind == "ROUNDSTATS":
            return round_stats(*args)
        if kind == "FIXEDPOINT":
            return fixed_point_round(*args)
        if kind == "DESCENT":
            return descent(*args)
        return scores(*args)

    return _TOKEN.sub(sub, text)


def expected_sql() -> dict[str, str]:
    """Job name -> expected SQL text for every bundled ``.sql`` file."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = _expand(item.read_text())
    return dict(sorted(out.items()))
