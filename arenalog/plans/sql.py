"""Plain SQL statements of what the core tables contain, for checking the Spark plans.

Each statement runs on DuckDB or any engine with its JSON functions, over the source
tables registered as views under their own names (``match_envelopes``,
``profile_snapshots`` and so on). They spell out what each table holds row by row, so the
test suite can compare every Spark job with an independent formulation.
"""

from __future__ import annotations

# Common table expressions: the deduplicated events and the typed facts parsed from them.
_EVENTS = """
events AS (
  SELECT event_id, event_type, match_id, event_time, payload, kafka_partition,
         kafka_offset, kafka_timestamp, ingestion_date
  FROM (SELECT *, row_number() OVER (
          PARTITION BY event_id
          ORDER BY kafka_timestamp, kafka_partition, kafka_offset, ingestion_date,
                   event_type NULLS FIRST, match_id NULLS FIRST, event_time NULLS FIRST,
                   payload NULLS FIRST) AS rn
        FROM match_envelopes) WHERE rn = 1
),
obj AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                 THEN payload END AS js
  FROM events
)"""


def _text(field: str) -> str:
    return f"json_extract_string(js, '$.{field}') AS {field}"


def _double(field: str) -> str:
    return (f"CASE WHEN json_type(js, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract(js, '$.{field}') AS DOUBLE) END AS {field}")


def _int(field: str, src: str = "js") -> str:
    return (f"CASE WHEN json_type({src}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({src}, '$.{field}') AS INTEGER) END AS {field}")


KILLS_CTE = f"""{_EVENTS},
kills AS (
  SELECT event_id, match_id, event_time, {_text('attacker_account_id')},
         {_text('attacker_nickname')}, {_text('victim_account_id')},
         {_text('victim_nickname')}, {_text('weapon')}, {_double('distance')}
  FROM obj WHERE event_type = 'LogPlayerKillV2'
),
damages AS (
  SELECT event_id, match_id, event_time, {_text('attacker_account_id')},
         {_text('victim_account_id')}, {_double('damage')}, {_text('damage_type')}
  FROM obj WHERE event_type = 'LogPlayerTakeDamage'
),
pickups AS (
  SELECT event_id, match_id, event_time, {_text('account_id')}, {_text('nickname')},
         {_text('item_id')}, {_text('category')}
  FROM obj WHERE event_type = 'LogItemPickup'
),
starts AS (
  SELECT * FROM (
    SELECT match_id, event_time, js, row_number() OVER (
      PARTITION BY match_id ORDER BY event_time NULLS FIRST, event_id NULLS FIRST) AS rn
    FROM obj WHERE event_type = 'LogMatchStart' AND match_id IS NOT NULL) WHERE rn = 1
),
ends AS (
  SELECT * FROM (
    SELECT match_id, event_time, js, row_number() OVER (
      PARTITION BY match_id ORDER BY event_time DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
    FROM obj WHERE event_type = 'LogMatchEnd' AND match_id IS NOT NULL) WHERE rn = 1
),
matches AS (
  SELECT s.match_id, s.event_time AS match_start_time,
         json_extract_string(s.js, '$.map_name') AS map_name,
         json_extract_string(s.js, '$.mode') AS mode, {_int('team_size', 's.js')},
         e.event_time AS match_end_time, {_int('duration_seconds', 'e.js')},
         {_int('survivor_count', 'e.js')}, e.event_time IS NOT NULL AS is_complete
  FROM starts s LEFT JOIN ends e ON s.match_id = e.match_id
)"""

PROFILE_CTE = """
one_per_date AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, snapshot_date
      ORDER BY season NULLS LAST, tier NULLS LAST, nickname NULLS LAST) AS rn
    FROM profile_snapshots) WHERE rn = 1
),
flagged AS (
  SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NULL THEN 1
                 WHEN tier IS NOT DISTINCT FROM lag(tier) OVER w
                  AND nickname IS NOT DISTINCT FROM lag(nickname) OVER w THEN 0
                 ELSE 1 END AS is_start
  FROM one_per_date WINDOW w AS (PARTITION BY account_id ORDER BY snapshot_date)
),
history AS (
  SELECT account_id, nickname, tier, snapshot_date AS valid_from,
         lead(snapshot_date) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS valid_to,
         lead(snapshot_date) OVER (PARTITION BY account_id ORDER BY snapshot_date) IS NULL
           AS is_current
  FROM flagged WHERE is_start = 1
)"""

DEDUPLICATED_EVENTS_SQL = f"WITH {_EVENTS.strip()} SELECT * FROM events"
SILVER_KILLS_SQL = f"WITH {KILLS_CTE.strip()} SELECT * FROM kills"
SILVER_DAMAGES_SQL = f"WITH {KILLS_CTE.strip()} SELECT * FROM damages"
SILVER_PICKUPS_SQL = f"WITH {KILLS_CTE.strip()} SELECT * FROM pickups"
SILVER_MATCHES_SQL = f"WITH {KILLS_CTE.strip()} SELECT * FROM matches"
INCOMPLETE_MATCHES_SQL = f"WITH {KILLS_CTE.strip()} SELECT * FROM matches WHERE NOT is_complete"
PLAYER_PROFILE_SCD_SQL = f"WITH {PROFILE_CTE.strip()} SELECT * FROM history"

ITEM_CATEGORY_STATS_SQL = f"""WITH {KILLS_CTE.strip()}
SELECT category, count(*) AS pickup_count FROM pickups GROUP BY category"""

WEAPON_KILL_COUNTS_SQL = f"""WITH {KILLS_CTE.strip()}
SELECT attacker_account_id AS account_id, weapon, count(*) AS weapon_kill_count
FROM kills WHERE attacker_account_id IS NOT NULL GROUP BY 1, 2"""

MATCH_SUMMARY_SQL = f"""WITH {KILLS_CTE.strip()}
SELECT m.match_id, m.map_name, m.mode, m.team_size, m.duration_seconds, m.survivor_count,
       m.is_complete, CAST(coalesce(k.n, 0) AS BIGINT) AS total_kills
FROM matches m LEFT JOIN (SELECT match_id, count(*) AS n FROM kills GROUP BY 1) k
  ON m.match_id = k.match_id"""

PLAYER_STATS_SQL = f"""WITH {KILLS_CTE.strip()}, {PROFILE_CTE.strip()},
roles AS (
  SELECT attacker_account_id AS account_id, 1 AS k, 0 AS d FROM kills
  WHERE attacker_account_id IS NOT NULL
  UNION ALL
  SELECT victim_account_id, 0, 1 FROM kills WHERE victim_account_id IS NOT NULL
),
kd AS (SELECT account_id, CAST(sum(k) AS BIGINT) AS kill_count,
              CAST(sum(d) AS BIGINT) AS death_count FROM roles GROUP BY 1),
wc AS (SELECT attacker_account_id AS account_id, weapon, count(*) AS n FROM kills
       WHERE attacker_account_id IS NOT NULL GROUP BY 1, 2),
fav AS (SELECT account_id, weapon FROM (
          SELECT *, row_number() OVER (PARTITION BY account_id
                                       ORDER BY n DESC, weapon ASC NULLS LAST) AS rn
          FROM wc) WHERE rn = 1)
SELECT kd.account_id, kill_count, death_count,
       CASE WHEN death_count = 0 THEN CAST(kill_count AS DOUBLE)
            ELSE kill_count / death_count END AS kd_ratio,
       fav.weapon AS favorite_weapon, h.nickname, h.tier AS current_tier
FROM kd LEFT JOIN fav ON kd.account_id = fav.account_id
LEFT JOIN (SELECT * FROM history WHERE is_current) h ON kd.account_id = h.account_id"""


def _instant(col: str) -> str:
    """UTC instant of ISO text with an optional fraction and an ignored trailing Z."""
    return (f"TRY_STRPTIME(regexp_replace({col}, 'Z$', ''), "
            f"['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])")


def _date(col: str) -> str:
    return f"CAST(TRY_STRPTIME(substr({col}, 1, 10), '%Y-%m-%d') AS DATE)"


_ROLES = """
roles AS (
  SELECT event_time, attacker_account_id AS account_id FROM kills
  UNION ALL SELECT event_time, victim_account_id FROM kills
  UNION ALL SELECT event_time, attacker_account_id FROM damages
  UNION ALL SELECT event_time, victim_account_id FROM damages
  UNION ALL SELECT event_time, account_id FROM pickups
)"""

DAILY_ACTIVE_PLAYERS_SQL = f"""WITH {KILLS_CTE.strip()}, {_ROLES.strip()},
active AS (
  SELECT {_date('event_time')} AS event_date, count(DISTINCT account_id) AS active_players
  FROM roles WHERE account_id IS NOT NULL AND {_date('event_time')} IS NOT NULL GROUP BY 1
),
per_day AS (SELECT {_date('event_time')} AS event_date, count(*) AS kills FROM kills GROUP BY 1)
SELECT a.event_date, a.active_players, coalesce(p.kills, 0) AS kills
FROM active a LEFT JOIN per_day p ON a.event_date = p.event_date"""

WEEKLY_RETENTION_SQL = f"""WITH {KILLS_CTE.strip()}, {_ROLES.strip()},
weekly AS (
  SELECT DISTINCT CAST(date_trunc('week', {_date('event_time')}) AS DATE) AS week_start,
         account_id
  FROM roles WHERE account_id IS NOT NULL AND {_date('event_time')} IS NOT NULL
)
SELECT w.week_start, count(*) AS active,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM weekly n
                                      WHERE n.account_id = w.account_id
                                        AND n.week_start = w.week_start + 7)) AS returned,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM weekly n
                                      WHERE n.account_id = w.account_id
                                        AND n.week_start = w.week_start + 7))
         / count(*) AS retention
FROM weekly w GROUP BY 1"""

PLAYER_MATCH_STATS_SQL = f"""WITH {KILLS_CTE.strip()},
parts AS (
  SELECT match_id, attacker_account_id AS account_id, 1 AS k, 0 AS d, NULL::DOUBLE AS dd,
         NULL::DOUBLE AS dt, 0 AS p FROM kills
  UNION ALL SELECT match_id, victim_account_id, 0, 1, NULL, NULL, 0 FROM kills
  UNION ALL SELECT match_id, attacker_account_id, 0, 0, damage, NULL, 0 FROM damages
  UNION ALL SELECT match_id, victim_account_id, 0, 0, NULL, damage, 0 FROM damages
  UNION ALL SELECT match_id, account_id, 0, 0, NULL, NULL, 1 FROM pickups
)
SELECT match_id, account_id, CAST(sum(k) AS BIGINT) AS kills, CAST(sum(d) AS BIGINT) AS deaths,
       coalesce(sum(dd), 0.0) AS damage_dealt, coalesce(sum(dt), 0.0) AS damage_taken,
       CAST(sum(p) AS BIGINT) AS pickups
FROM parts WHERE match_id IS NOT NULL AND account_id IS NOT NULL GROUP BY 1, 2"""

WEAPON_STATS_SQL = f"""WITH {KILLS_CTE.strip()}
SELECT weapon, count(*) AS kills, count(DISTINCT attacker_account_id) AS known_attackers,
       avg(distance) AS avg_distance, max(distance) AS max_distance
FROM kills GROUP BY weapon"""

MAP_MODE_STATS_SQL = f"""WITH {KILLS_CTE.strip()},
summary AS (
  SELECT m.*, CAST(coalesce(k.n, 0) AS BIGINT) AS total_kills
  FROM matches m LEFT JOIN (SELECT match_id, count(*) AS n FROM kills GROUP BY 1) k
    ON m.match_id = k.match_id
)
SELECT map_name, mode, count(*) AS matches, count(*) FILTER (WHERE is_complete) AS complete_matches,
       count(*) FILTER (WHERE is_complete) / count(*) AS completion_rate,
       avg(duration_seconds) FILTER (WHERE is_complete) AS avg_duration_seconds,
       CAST(sum(total_kills) AS BIGINT) AS total_kills
FROM summary GROUP BY 1, 2"""

CATEGORY_PICKUPS_ROLLUP_SQL = f"""WITH {KILLS_CTE.strip()},
j AS (SELECT m.map_name, p.category FROM pickups p JOIN matches m ON p.match_id = m.match_id)
SELECT 'map_category' AS level, map_name, category, count(*) AS pickups FROM j GROUP BY 2, 3
UNION ALL SELECT 'map', map_name, NULL, count(*) FROM j GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM j"""

TOP_KILLERS_PER_MAP_SQL = f"""WITH {KILLS_CTE.strip()},
c AS (SELECT m.map_name, k.attacker_account_id AS account_id, count(*) AS kills
      FROM kills k JOIN matches m ON k.match_id = m.match_id
      WHERE k.attacker_account_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY map_name ORDER BY kills DESC, account_id) AS rank
      FROM c)
SELECT map_name, CAST(rank AS INTEGER) AS rank, account_id, kills FROM r WHERE rank <= 10"""

NEMESIS_SQL = f"""WITH {KILLS_CTE.strip()},
c AS (SELECT victim_account_id, attacker_account_id, count(*) AS n FROM kills
      WHERE victim_account_id IS NOT NULL AND attacker_account_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY victim_account_id
                                   ORDER BY n DESC, attacker_account_id) AS rn,
             sum(n) OVER (PARTITION BY victim_account_id) AS total FROM c)
SELECT victim_account_id AS account_id, attacker_account_id AS nemesis_account_id,
       n AS kills_by_nemesis, CAST(total AS BIGINT) AS total_deaths FROM r WHERE rn = 1"""

NICKNAME_HISTORY_SQL = f"""WITH {KILLS_CTE.strip()},
pairs AS (
  SELECT attacker_account_id AS account_id, attacker_nickname AS nickname, event_time FROM kills
  UNION ALL SELECT victim_account_id, victim_nickname, event_time FROM kills
  UNION ALL SELECT account_id, nickname, event_time FROM pickups
)
SELECT account_id, nickname, count(*) AS events, min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM pairs WHERE account_id IS NOT NULL AND nickname IS NOT NULL GROUP BY 1, 2"""

PICKUP_CATEGORY_PIVOT_SQL = f"""WITH {KILLS_CTE.strip()}
SELECT account_id,
       count(*) FILTER (WHERE category = 'Weapon') AS weapon,
       count(*) FILTER (WHERE category = 'Healing') AS healing,
       count(*) FILTER (WHERE category = 'Armor') AS armor,
       count(*) FILTER (WHERE category = 'Ammo') AS ammo,
       count(*) FILTER (WHERE category IS NULL
                          OR category NOT IN ('Weapon', 'Healing', 'Armor', 'Ammo')) AS other,
       count(*) AS total
FROM pickups WHERE account_id IS NOT NULL GROUP BY 1"""

ACTIONS_AFTER_DEATH_SQL = f"""WITH {KILLS_CTE.strip()},
deaths AS (
  SELECT match_id, victim_account_id AS account_id, min({_instant('event_time')}) AS death_time
  FROM kills
  WHERE attacker_account_id IS NOT NULL AND victim_account_id IS NOT NULL
    AND match_id IS NOT NULL AND {_instant('event_time')} IS NOT NULL
  GROUP BY 1, 2
),
acts AS (
  SELECT match_id, attacker_account_id AS account_id, event_id, 'LogPlayerKillV2' AS event_type,
         event_time FROM kills
  UNION ALL SELECT match_id, attacker_account_id, event_id, 'LogPlayerTakeDamage', event_time
  FROM damages
  UNION ALL SELECT match_id, account_id, event_id, 'LogItemPickup', event_time FROM pickups
)
SELECT a.match_id, a.account_id, d.death_time, a.event_id, a.event_type, a.event_time
FROM acts a JOIN deaths d ON a.match_id = d.match_id AND a.account_id = d.account_id
WHERE {_instant('a.event_time')} > d.death_time"""

EVENTS_OUTSIDE_MATCH_WINDOW_SQL = f"""WITH {KILLS_CTE.strip()},
acts AS (
  SELECT event_id, match_id, event_type, event_time, {_instant('event_time')} AS t FROM events
  WHERE event_type IN ('LogPlayerKillV2', 'LogPlayerTakeDamage', 'LogItemPickup')
),
pos AS (
  SELECT a.event_id, a.match_id, a.event_type, a.event_time,
         CASE WHEN a.t < {_instant('m.match_start_time')} THEN 'before_start'
              WHEN m.is_complete AND a.t > {_instant('m.match_end_time')} THEN 'after_end'
         END AS position
  FROM acts a JOIN matches m ON a.match_id = m.match_id WHERE a.t IS NOT NULL
)
SELECT * FROM pos WHERE position IS NOT NULL"""

MATCH_DURATION_MISMATCH_SQL = f"""WITH {KILLS_CTE.strip()},
o AS (
  SELECT match_id, duration_seconds AS reported_seconds,
         CAST(floor(epoch_us({_instant('match_end_time')}) / 1e6
                    - epoch_us({_instant('match_start_time')}) / 1e6) AS BIGINT) AS observed_seconds
  FROM matches
  WHERE is_complete AND {_instant('match_start_time')} IS NOT NULL
    AND {_instant('match_end_time')} IS NOT NULL
)
SELECT * FROM o WHERE reported_seconds IS NULL OR abs(reported_seconds - observed_seconds) > 60"""

HOURLY_EVENT_VOLUME_SQL = f"""WITH {_EVENTS.strip()},
h AS (SELECT TRY_STRPTIME(substr(event_time, 1, 13), '%Y-%m-%dT%H') AS event_hour, event_type,
             match_id FROM events)
SELECT event_hour, event_type, count(*) AS events, count(DISTINCT match_id) AS matches
FROM h WHERE event_hour IS NOT NULL GROUP BY 1, 2"""

ORPHAN_MATCH_EVENTS_SQL = f"""WITH {_EVENTS.strip()}
SELECT match_id, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'LogPlayerKillV2') AS kills,
       coalesce(bool_or(event_type = 'LogMatchEnd'), false) AS has_end,
       min(event_time) AS first_event_time
FROM events WHERE match_id IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE event_type = 'LogMatchStart') = 0"""

LATE_ARRIVALS_SQL = f"""
SELECT ingestion_date, {_date('event_time')} AS event_date, event_type,
       CAST(ingestion_date - {_date('event_time')} AS INTEGER) AS days_late,
       count(*) AS events
FROM match_envelopes GROUP BY 1, 2, 3, 4"""

EVENT_TYPE_COUNTS_SQL = f"""WITH {_EVENTS.strip()},
l AS (SELECT event_type, count(*) AS landed FROM match_envelopes GROUP BY 1),
d AS (SELECT event_type, count(*) AS n FROM events GROUP BY 1)
SELECT l.event_type, l.landed, coalesce(d.n, 0) AS distinct_events
FROM l LEFT JOIN d ON l.event_type IS NOT DISTINCT FROM d.event_type"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT kafka_partition, kafka_offset FROM match_envelopes),
n AS (SELECT kafka_partition, kafka_offset,
             lead(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS nxt
      FROM o)
SELECT kafka_partition, kafka_offset + 1 AS gap_start, nxt - 1 AS gap_end,
       nxt - kafka_offset - 1 AS missing
FROM n WHERE nxt - kafka_offset > 1"""

DUPLICATE_CONFLICTS_SQL = f"""WITH {_EVENTS.strip()},
v AS (SELECT event_id, count(*) AS deliveries,
             count(DISTINCT (event_type, match_id, event_time, payload)) AS versions
      FROM match_envelopes WHERE event_id IS NOT NULL GROUP BY 1)
SELECT v.event_id, v.deliveries, v.versions, e.payload AS kept_payload
FROM v JOIN events e ON v.event_id = e.event_id WHERE v.versions > 1"""

MALFORMED_EVENTS_SQL = f"""WITH {_EVENTS.strip()},
r AS (
  SELECT event_id, event_type, match_id, event_time, payload, kafka_partition, kafka_offset,
         CASE WHEN event_id IS NULL OR event_type IS NULL THEN 'undecoded'
              WHEN event_type NOT IN ('LogMatchStart', 'LogMatchEnd', 'LogPlayerKillV2',
                                      'LogPlayerTakeDamage', 'LogItemPickup') THEN 'unknown_type'
              WHEN match_id IS NULL THEN 'missing_match'
              WHEN event_time IS NULL OR length(event_time) < 19 OR
                   TRY_STRPTIME(substr(event_time, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL
                THEN 'bad_time'
              WHEN payload IS NULL OR NOT json_valid(payload) THEN 'bad_payload'
              WHEN json_type(payload) <> 'OBJECT' THEN 'bad_payload'
         END AS reason
  FROM events
)
SELECT * FROM r WHERE reason IS NOT NULL"""

QUALITY_BREACHES_SQL = """
WITH long AS (
  SELECT run_timestamp, 'duplicate_count' AS metric, CAST(duplicate_count AS DOUBLE) AS value
  FROM quality_ledger
  UNION ALL SELECT run_timestamp, 'incomplete_matches', incomplete_matches FROM quality_ledger
  UNION ALL SELECT run_timestamp, 'loss_ratio', loss_ratio FROM quality_ledger
  UNION ALL SELECT run_timestamp, 'total_events', total_events FROM quality_ledger
  UNION ALL SELECT run_timestamp, 'total_matches', total_matches FROM quality_ledger
)
SELECT l.run_timestamp, l.metric, l.value, q.max_value
FROM long l JOIN quality_limits q ON l.metric = q.metric
WHERE q.max_value IS NOT NULL AND l.value > q.max_value"""

LEDGER_LOSS_TREND_SQL = """
SELECT run_timestamp, loss_ratio,
       avg(loss_ratio) OVER (ORDER BY run_timestamp, total_events, total_matches,
                             incomplete_matches, duplicate_count
                             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS avg_loss_5,
       loss_ratio - lag(loss_ratio) OVER (ORDER BY run_timestamp, total_events, total_matches,
                                          incomplete_matches, duplicate_count) AS delta
FROM quality_ledger"""

SNAPSHOT_ISSUES_SQL = """
WITH g AS (
  SELECT account_id, snapshot_date, count(*) AS rows,
         count(*) > count(DISTINCT (season, tier, nickname)) AS repeated,
         count(DISTINCT (season, tier, nickname)) > 1 AS conflicting,
         bool_or(tier IS NULL) AS null_tier,
         bool_or(tier IS NOT NULL AND tier NOT IN ('Bronze', 'Silver', 'Gold', 'Platinum',
                                                   'Diamond', 'Master')) AS unknown_tier
  FROM profile_snapshots GROUP BY 1, 2
)
SELECT account_id, snapshot_date, 'repeated_row' AS issue, rows FROM g WHERE repeated
UNION ALL SELECT account_id, snapshot_date, 'conflicting_values', rows FROM g WHERE conflicting
UNION ALL SELECT account_id, snapshot_date, 'null_tier', rows FROM g WHERE null_tier
UNION ALL SELECT account_id, snapshot_date, 'unknown_tier', rows FROM g WHERE unknown_tier"""

CLASSIFY_ITEMS_SQL = f"""WITH {KILLS_CTE.strip()}
SELECT p.event_id, p.item_id, p.category AS reported_category,
       coalesce(c.category, 'Ammo') AS category,
       coalesce(p.category = coalesce(c.category, 'Ammo'), false) AS agrees
FROM pickups p LEFT JOIN item_catalog c ON p.item_id = c.item_id"""

KILLS_WITH_TIER_AT_TIME_SQL = f"""WITH {KILLS_CTE.strip()}, {PROFILE_CTE.strip()}
SELECT k.event_id, k.match_id, k.event_time, k.attacker_account_id,
       (SELECT h.tier FROM history h WHERE h.account_id = k.attacker_account_id
          AND h.valid_from <= k.event_time
          AND (h.valid_to IS NULL OR k.event_time < h.valid_to)) AS attacker_tier,
       k.victim_account_id,
       (SELECT h.tier FROM history h WHERE h.account_id = k.victim_account_id
          AND h.valid_from <= k.event_time
          AND (h.valid_to IS NULL OR k.event_time < h.valid_to)) AS victim_tier
FROM kills k"""

TIER_MATCHUP_KILLS_SQL = f"""WITH t AS ({KILLS_WITH_TIER_AT_TIME_SQL})
SELECT attacker_tier, victim_tier, count(*) AS kills FROM t GROUP BY 1, 2"""

TIER_TRANSITIONS_SQL = f"""WITH {PROFILE_CTE.strip()},
t AS (SELECT lag(tier) OVER w AS from_tier, tier AS to_tier, valid_from AS changed_on,
             row_number() OVER w AS rn
      FROM history WINDOW w AS (PARTITION BY account_id ORDER BY valid_from))
SELECT from_tier, to_tier, changed_on, count(*) AS players FROM t WHERE rn > 1 GROUP BY 1, 2, 3"""

PROFILE_AS_OF_SQL = f"""WITH {PROFILE_CTE.strip()}
SELECT account_id, nickname, tier, valid_from FROM history
WHERE valid_from <= '2026-07-01T00:00:00'
  AND (valid_to IS NULL OR '2026-07-01T00:00:00' < valid_to)"""

_TELEMETRY = """
typed AS (
  SELECT match_id, seq, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN json_extract_string(body, '$._T') END AS record_type
  FROM telemetry_dumps
)"""

TELEMETRY_TYPE_COUNTS_SQL = f"""WITH {_TELEMETRY.strip()}
SELECT match_id, record_type, count(*) AS records,
       CAST(sum(count(*)) OVER (PARTITION BY match_id) AS BIGINT) AS match_records
FROM typed GROUP BY 1, 2"""

TELEMETRY_TYPE_RANKING_SQL = f"""WITH {_TELEMETRY.strip()},
c AS (SELECT record_type, count(*) AS records FROM typed GROUP BY 1)
SELECT record_type, records, records / sum(records) OVER () AS share,
       CAST(row_number() OVER (ORDER BY records DESC, record_type ASC NULLS LAST) AS INTEGER) AS rank
FROM c"""

TELEMETRY_TYPE_SAMPLES_SQL = f"""WITH {_TELEMETRY.strip()},
f AS (SELECT *, row_number() OVER (PARTITION BY match_id, record_type ORDER BY seq) AS rn
      FROM typed WHERE record_type IN ('LogMatchStart', 'LogMatchEnd', 'LogPlayerKillV2',
                                       'LogPlayerTakeDamage', 'LogItemPickup'))
SELECT match_id, record_type, seq, substr(body, 1, 2000) AS sample FROM f WHERE rn = 1"""

MATCHES_WITH_KILLS_SQL = f"""WITH {_TELEMETRY.strip()}
SELECT match_id, count(*) FILTER (WHERE record_type = 'LogPlayerKillV2') AS kill_records,
       count(*) AS total_records
FROM typed GROUP BY 1 HAVING count(*) FILTER (WHERE record_type = 'LogPlayerKillV2') > 0"""

QUALITY_METRICS_SQL = f"""WITH {KILLS_CTE.strip()}
SELECT (SELECT count(*) FROM match_envelopes) - (SELECT count(*) FROM events) AS duplicate_count,
       (SELECT count(*) FROM matches WHERE NOT is_complete) AS incomplete_matches,
       coalesce((SELECT count(*) FILTER (WHERE NOT is_complete) / nullif(count(*), 0)
                 FROM matches), 0.0) AS loss_ratio,
       (SELECT count(*) FROM events) AS total_events,
       (SELECT count(*) FROM matches) AS total_matches,
       (SELECT max(kafka_timestamp) FROM match_envelopes) AS run_timestamp"""

EXPORT_DAILY_JSON_SQL = """
WITH d AS (SELECT match_id, substr(min(event_time), 1, 10) AS day FROM match_envelopes
           WHERE event_type = 'LogMatchStart' AND match_id IS NOT NULL
             AND event_time IS NOT NULL GROUP BY 1)
SELECT coalesce(d.day, 'unknown') AS day, e.event_id, e.event_type, e.match_id, e.event_time,
       e.payload
FROM match_envelopes e LEFT JOIN d ON e.match_id = d.match_id"""

STREAM_KILLS_PER_MINUTE_SQL = f"""
SELECT match_id, date_trunc('minute', {_instant('event_time')}) AS minute, count(*) AS kills
FROM match_envelopes
WHERE event_type = 'LogPlayerKillV2' AND match_id IS NOT NULL
  AND {_instant('event_time')} IS NOT NULL
GROUP BY 1, 2"""

STREAM_MATCH_STATUS_SQL = f"""
WITH used AS (
  SELECT match_id, event_type, {_instant('event_time')} AS t FROM match_envelopes
  WHERE event_type IN ('LogMatchStart', 'LogMatchEnd') AND match_id IS NOT NULL
    AND {_instant('event_time')} IS NOT NULL
),
b AS (SELECT match_id, min(t) FILTER (WHERE event_type = 'LogMatchStart') AS start_time,
             max(t) FILTER (WHERE event_type = 'LogMatchEnd') AS end_time FROM used GROUP BY 1)
SELECT match_id,
       CASE WHEN start_time IS NOT NULL AND end_time IS NOT NULL THEN 'complete'
            WHEN start_time IS NULL THEN 'end_only'
            WHEN (SELECT max(t) FROM used) >= start_time + INTERVAL 2 HOUR THEN 'lost'
            ELSE 'open' END AS status,
       start_time, end_time
FROM b"""

STREAM_PLAYER_SESSIONS_SQL = f"""WITH {KILLS_CTE.strip()},
acts AS (
  SELECT attacker_account_id AS account_id, {_instant('event_time')} AS t FROM kills
  UNION ALL SELECT attacker_account_id, {_instant('event_time')} FROM damages
  UNION ALL SELECT account_id, {_instant('event_time')} FROM pickups
),
f AS (SELECT account_id, t,
             CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS new_session
      FROM acts WHERE account_id IS NOT NULL AND t IS NOT NULL
      WINDOW w AS (PARTITION BY account_id ORDER BY t)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY account_id ORDER BY t
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT account_id, min(t) AS session_start, max(t) AS session_end, count(*) AS activities
FROM s GROUP BY account_id, sid"""

STREAM_LIVE_LEADERBOARD_SQL = f"""WITH {KILLS_CTE.strip()},
c AS (SELECT attacker_account_id AS account_id, count(*) AS kills FROM kills
      WHERE attacker_account_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY kills DESC, account_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, account_id, kills FROM r WHERE rank <= 10"""

WEAPON_PICKUP_CONVERSION_SQL = f"""WITH {KILLS_CTE.strip()},
p AS (SELECT item_id AS weapon, count(*) AS pickups, count(DISTINCT account_id) AS pickers,
             count(*) FILTER (WHERE category = 'Weapon') AS weapon_rows
      FROM pickups WHERE item_id IS NOT NULL GROUP BY 1),
k AS (SELECT weapon, count(*) AS kills FROM kills WHERE weapon IS NOT NULL GROUP BY 1)
SELECT coalesce(p.weapon, k.weapon) AS weapon, coalesce(p.pickups, 0) AS pickups,
       coalesce(p.pickers, 0) AS pickers, coalesce(k.kills, 0) AS kills,
       CASE WHEN coalesce(p.pickups, 0) = 0 THEN NULL
            ELSE coalesce(k.kills, 0) / p.pickups END AS kills_per_pickup
FROM p FULL JOIN k ON p.weapon = k.weapon
WHERE k.kills IS NOT NULL OR p.weapon_rows > 0"""

DAILY_MATCH_LOSS_SQL = f"""WITH {KILLS_CTE.strip()}
SELECT {_date('match_start_time')} AS start_date, count(*) AS matches,
       count(*) FILTER (WHERE NOT is_complete) AS incomplete,
       count(*) FILTER (WHERE NOT is_complete) / count(*) AS loss_ratio
FROM matches GROUP BY 1"""


KILL_ASSISTS_SQL = f"""WITH {KILLS_CTE.strip()},
deaths AS (
  SELECT *, {_instant('event_time')} AS at FROM kills
  WHERE match_id IS NOT NULL AND victim_account_id IS NOT NULL AND {_instant('event_time')} IS NOT NULL
),
made AS (
  SELECT k.*, (SELECT max(p.at) FROM deaths p WHERE p.match_id = k.match_id
               AND p.victim_account_id = k.victim_account_id AND p.at < k.at) AS previous
  FROM deaths k WHERE attacker_account_id IS NOT NULL
),
wounds AS (SELECT *, {_instant('event_time')} AS at FROM damages)
SELECT k.event_id, k.match_id, k.attacker_account_id AS killer_account_id, k.victim_account_id,
       w.attacker_account_id AS assist_account_id, count(*) AS hits,
       coalesce(sum(w.damage), 0.0) AS assist_damage
FROM made k JOIN wounds w ON w.match_id = k.match_id AND w.victim_account_id = k.victim_account_id
 AND w.at <= k.at AND (k.previous IS NULL OR w.at > k.previous)
 AND w.attacker_account_id NOT IN (k.attacker_account_id, k.victim_account_id)
GROUP BY ALL"""

# The events held after each landing day are numbered anew from the copies landed by then.
QUALITY_LEDGER_BACKFILL_SQL = """
WITH days AS (SELECT DISTINCT ingestion_date AS run_date FROM match_envelopes),
landed AS (
  SELECT run_date, e.*, row_number() OVER (
    PARTITION BY run_date, event_id
    ORDER BY kafka_timestamp, kafka_partition, kafka_offset, ingestion_date, event_type NULLS FIRST,
             match_id NULLS FIRST, event_time NULLS FIRST, payload NULLS FIRST) AS rn
  FROM days JOIN match_envelopes e ON e.ingestion_date <= run_date
),
figures AS (
  SELECT run_date, count(*) AS landed, count(*) FILTER (WHERE rn = 1) AS total_events,
         count(DISTINCT match_id) FILTER (WHERE rn = 1 AND event_type = 'LogMatchStart') AS total_matches
  FROM landed GROUP BY 1
),
complete AS (
  SELECT run_date, count(*) AS n FROM (
    SELECT run_date, match_id FROM landed WHERE rn = 1 AND match_id IS NOT NULL GROUP BY 1, 2
    HAVING count(*) FILTER (WHERE event_type = 'LogMatchStart') > 0
       AND count(*) FILTER (WHERE event_type = 'LogMatchEnd' AND event_time IS NOT NULL) > 0)
  GROUP BY 1
)
SELECT f.run_date, landed - total_events AS duplicate_count,
       total_matches - coalesce(n, 0) AS incomplete_matches,
       coalesce((total_matches - coalesce(n, 0)) / nullif(total_matches, 0), 0.0) AS loss_ratio,
       total_events, total_matches
FROM figures f LEFT JOIN complete c ON f.run_date = c.run_date"""


MATCH_STANDINGS_SQL = f"""WITH {KILLS_CTE.strip()},
seen AS (
  SELECT match_id, attacker_account_id AS account_id, NULL::TIMESTAMP AS died FROM kills
  UNION ALL SELECT match_id, victim_account_id, {_instant('event_time')} FROM kills
  UNION ALL SELECT match_id, attacker_account_id, NULL FROM damages
  UNION ALL SELECT match_id, victim_account_id, NULL FROM damages
  UNION ALL SELECT match_id, account_id, NULL FROM pickups
),
players AS (
  SELECT match_id, account_id, max(died) AS death_time FROM seen
  WHERE account_id IS NOT NULL AND match_id IN (SELECT match_id FROM matches WHERE is_complete) GROUP BY 1, 2
)
SELECT match_id, account_id, rank() OVER (PARTITION BY match_id ORDER BY death_time DESC NULLS FIRST) AS place,
       count(*) OVER (PARTITION BY match_id) AS players, death_time
FROM players"""

WEAPON_MATCHUPS_SQL = f"""WITH {KILLS_CTE.strip()},
deaths AS (
  SELECT *, {_instant('event_time')} AS at FROM kills
  WHERE match_id IS NOT NULL AND victim_account_id IS NOT NULL AND weapon IS NOT NULL
),
taken AS (
  SELECT *, {_instant('event_time')} AS at FROM pickups
  WHERE item_id IN (SELECT item_id FROM item_catalog WHERE category = 'Weapon')
),
pairs AS (
  SELECT weapon AS a, (SELECT t.item_id FROM taken t WHERE t.match_id = d.match_id
    AND t.account_id = d.victim_account_id AND t.at <= d.at ORDER BY t.at DESC, t.item_id DESC LIMIT 1) AS v
  FROM deaths d WHERE d.at IS NOT NULL
),
counts AS (SELECT a, v, count(*) AS n FROM pairs GROUP BY 1, 2)
SELECT c.a AS attacker_weapon, c.v AS victim_weapon, c.n AS kills,
       CASE WHEN c.v IS NOT NULL THEN c.n / (c.n + coalesce(o.n, 0)) END AS win_share
FROM counts c LEFT JOIN counts o ON o.a = c.v AND o.v = c.a"""

# Who was active on which date, from which active players of any period follow.
ACTIVE_PLAYER_DAYS_SQL = f"""WITH {KILLS_CTE.strip()}, {_ROLES.strip()}
SELECT DISTINCT {_date('event_time')} AS event_date, account_id FROM roles
WHERE account_id IS NOT NULL AND {_date('event_time')} IS NOT NULL"""
