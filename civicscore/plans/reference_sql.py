"""Reference SQL (DuckDB) for the jobs of this package, used to test them.

Each constant computes what the job of the same name returns, over the tables
registered as views under their own names (``voter_file``, ``election_calendar``,
``vote_history``, ``registration_changes``, ``turnout_labels``). The SQL is written
independently of the Spark plans: the history is unpivoted to one row per voter and
election, cohort maxima use a window, and the change feed is folded with windows.
Scores are summed oldest election first, as the Spark jobs do, so equal histories
give bit-equal totals in both engines.

Voter-file columns that are not elections are named once, below; every other column
of ``voter_file`` is read as an election and matched to the calendar.
"""

from __future__ import annotations

# Voter-file columns that are not election history cells.
NON_ELECTION_COLUMNS = (
    "voter_id, county_code, precinct, party, dob, reg_date, status, "
    "last_name, first_name, middle_name, gender, res_address, mail_address"
)
KEPT = "party IN ('DEM', 'REP', 'UNA')"
AS_OF = "DATE '2023-01-01'"
DATE_SHAPE = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"
COUNTED = "ballot_status IN ('ACCEPTED', 'CURED')"

CALENDAR_CTE = """cal AS (
    SELECT election_code, CAST(strptime(election_date, '%m-%d-%Y') AS DATE) AS election_date,
           lpad(CAST(row_number() OVER (ORDER BY strptime(election_date, '%m-%d-%Y'), election_code) AS VARCHAR),
                4, '0') AS pos
    FROM election_calendar
)"""

# Wide outputs are pivoted on '<pos>_<name>' so that they come out in calendar order; the
# position prefix is then cut off by a regex rename of the columns.


def _scored_ctes(
    source: str,
    kept: str = KEPT,
    missing_reg_as_of: bool = False,
    calendar: bool = True,
    k_cte: str | None = None,
    cells_cte: str | None = None,
) -> str:
    """CTEs ending in ``final``: one row per distinct kept row of ``source`` with its scores.

    ``source`` is a relation shaped like ``voter_file``. ``k_cte`` and ``cells_cte``
    replace the distinct rows (``k``) and their long history (``cells``) when the
    history does not come from the source's own columns.
    """
    reg_eff = (
        f"CASE WHEN reg_date IS NULL OR reg_date = 'null' THEN {AS_OF} ELSE reg_parsed END"
        if missing_reg_as_of
        else "reg_parsed"
    )
    head = CALENDAR_CTE + ",\n" if calendar else ""
    k = k_cte or f"""k AS MATERIALIZED (
    SELECT row_number() OVER () AS kid, *
    FROM (
        SELECT COLUMNS(* EXCLUDE ({NON_ELECTION_COLUMNS})), voter_id, party, dob, reg_date,
               count(*) AS n_copies, min(county_code) AS county_code
        FROM src
        GROUP BY ALL
    )
)"""
    cells = cells_cte or """cells AS (
    FROM (SELECT * EXCLUDE (voter_id, party, dob, reg_date, n_copies, county_code) FROM k)
    UNPIVOT INCLUDE NULLS (cell FOR election_code IN (COLUMNS(* EXCLUDE (kid))))
)"""
    return head + f"""src AS (
    SELECT * FROM {source} WHERE {kept}
),
{k},
{cells},
hist AS (
    SELECT cells.kid, cal.election_code, cal.election_date, cells.cell
    FROM cells JOIN cal USING (election_code)
),
firsts AS (
    SELECT kid, min(election_date) FILTER (WHERE cell IS NOT NULL AND cell <> 'null') AS first_election
    FROM hist GROUP BY kid
),
voters AS (
    SELECT k.kid, k.voter_id, k.party, k.dob, k.reg_date, k.n_copies, k.county_code,
           CASE WHEN k.dob IS NULL OR k.dob = 'null' THEN 2005
                ELSE CAST(year(CAST(strptime(k.dob, '%m/%d/%Y') AS DATE)) AS INTEGER) END AS year_of_birth,
           CASE WHEN regexp_full_match(k.reg_date, {DATE_SHAPE})
                THEN CAST(try_strptime(k.reg_date, '%m/%d/%Y') AS DATE) END AS reg_parsed,
           coalesce(f.first_election, {AS_OF}) AS effective_reg_date
    FROM k JOIN firsts f USING (kid)
),
voters_e AS (
    SELECT *, {reg_eff} AS reg_eff FROM voters
),
cleaned AS (
    SELECT h.kid, h.election_code, h.election_date,
           CASE WHEN v.reg_eff IS NOT NULL AND least(v.reg_eff, v.effective_reg_date) <= h.election_date
                THEN CASE WHEN h.cell IN ('Y', 'A') THEN 1 ELSE 0 END END AS cleaned
    FROM hist h JOIN voters_e v USING (kid)
),
weights AS (
    SELECT election_code, any_value(election_date) AS election_date,
           count(cleaned) AS eligible, coalesce(sum(cleaned), 0) AS voted,
           CAST(sum(cleaned) AS DOUBLE) / nullif(count(cleaned), 0) AS turnout_rate,
           1.0 - CAST(sum(cleaned) AS DOUBLE) / nullif(count(cleaned), 0) AS weight
    FROM cleaned GROUP BY election_code
),
weighted AS (
    SELECT c.kid, c.election_code, c.election_date, c.cleaned, c.cleaned * w.weight AS weighted
    FROM cleaned c JOIN weights w USING (election_code)
),
totals AS (
    SELECT kid,
           CAST(count(cleaned) AS INTEGER) AS n_eligible,
           CAST(coalesce(sum(cleaned), 0) AS INTEGER) AS n_voted,
           list_reduce(list(coalesce(weighted, 0.0) ORDER BY election_date), lambda a, b: a + b, 0.0)
               AS weighted_turnout
    FROM weighted GROUP BY kid
),
scored AS (
    SELECT v.*, t.n_eligible, t.n_voted, t.weighted_turnout,
           max(t.weighted_turnout) OVER (PARTITION BY v.effective_reg_date) AS cohort_max
    FROM voters v JOIN totals t USING (kid)
),
final AS (
    SELECT *, CASE WHEN cohort_max <> 0 THEN weighted_turnout / cohort_max END AS normalized_turnout
    FROM scored
)"""


SCORED = _scored_ctes("voter_file")
SCORE_COLUMNS = (
    "voter_id, party, dob, reg_date, year_of_birth, effective_reg_date, weighted_turnout, normalized_turnout"
)

LOAD_VOTER_FILE_SQL = f"""
SELECT voter_id, party, dob, reg_date,
       COLUMNS(* EXCLUDE ({NON_ELECTION_COLUMNS}))
FROM voter_file
"""

FILTER_PARTIES_SQL = f"SELECT * FROM voter_file WHERE {KEPT}"

AUDIT_ROW_COUNTS_SQL = f"""
SELECT count(*) AS rows_in, count(*) FILTER (WHERE {KEPT}) AS rows_kept FROM voter_file
"""

PREPARE_VOTERS_SQL = f"""
SELECT voter_id, party, dob, reg_date, COLUMNS(* EXCLUDE (voter_id, county_code, precinct, party, dob, reg_date, status)),
       CASE WHEN dob IS NULL OR dob = 'null' THEN 2005
            ELSE CAST(year(CAST(strptime(dob, '%m/%d/%Y') AS DATE)) AS INTEGER) END AS year_of_birth
FROM voter_roll WHERE {KEPT}
"""

FIND_DUPLICATES_SQL = f"""
SELECT * EXCLUDE (n), n AS n_copies
FROM (
    SELECT voter_id, party, dob, reg_date, COLUMNS(* EXCLUDE ({NON_ELECTION_COLUMNS})), count(*) AS n
    FROM voter_file WHERE {KEPT} GROUP BY ALL
)
WHERE n > 1
"""

FIND_DUPLICATE_VOTER_IDS_SQL = f"""
WITH rows AS (
    SELECT voter_id, party, dob, reg_date, COLUMNS(* EXCLUDE ({NON_ELECTION_COLUMNS})), count(*) AS n
    FROM voter_file WHERE {KEPT} GROUP BY ALL
)
SELECT voter_id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct_rows
FROM rows GROUP BY voter_id HAVING sum(n) > 1
"""

WITH_YEAR_OF_BIRTH_SQL = """
SELECT voter_id, dob,
       CASE WHEN dob IS NULL OR dob = 'null' THEN 2005
            ELSE CAST(year(CAST(strptime(dob, '%m/%d/%Y') AS DATE)) AS INTEGER) END AS year_of_birth
FROM voter_file
"""

# Every voter-file row (no party filter, repeats kept), with its first recorded election.
_ALL_ROWS = f"""{CALENDAR_CTE},
rows AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM voter_file),
cells AS (
    FROM (SELECT rid, COLUMNS(* EXCLUDE (rid, {NON_ELECTION_COLUMNS})) FROM rows)
    UNPIVOT INCLUDE NULLS (cell FOR election_code IN (COLUMNS(* EXCLUDE (rid))))
),
hist AS (SELECT cells.rid, cal.election_code, cal.election_date, cells.cell FROM cells JOIN cal USING (election_code)),
eff AS (
    SELECT rid, coalesce(min(election_date) FILTER (WHERE cell IS NOT NULL AND cell <> 'null'), {AS_OF})
           AS effective_reg_date
    FROM hist GROUP BY rid
),
parsed AS (
    SELECT r.rid, r.voter_id, r.reg_date, e.effective_reg_date,
           CASE WHEN regexp_full_match(r.reg_date, {DATE_SHAPE})
                THEN CAST(try_strptime(r.reg_date, '%m/%d/%Y') AS DATE) END AS reg_parsed
    FROM rows r JOIN eff e USING (rid)
),
elig AS (
    SELECT rid, voter_id, reg_date, effective_reg_date,
           CASE WHEN reg_parsed IS NOT NULL THEN least(reg_parsed, effective_reg_date) END AS eligibility_date
    FROM parsed
)"""

WITH_EFFECTIVE_REG_DATE_SQL = f"""
WITH {_ALL_ROWS}
SELECT voter_id, effective_reg_date FROM elig
"""

WITH_ELIGIBILITY_DATE_SQL = f"""
WITH {_ALL_ROWS}
SELECT voter_id, reg_date, effective_reg_date, eligibility_date FROM elig
"""

WITH_CLEANED_VOTES_SQL = f"""
WITH {_ALL_ROWS},
cleaned AS (
    SELECT h.rid, c.pos || '_' || h.election_code || '_cleaned' AS name,
           CASE WHEN e.eligibility_date <= h.election_date
                THEN CASE WHEN h.cell IN ('Y', 'A') THEN 1 ELSE 0 END END AS cleaned
    FROM hist h JOIN elig e USING (rid) JOIN cal c USING (election_code)
)
SELECT e.voter_id, COLUMNS('^[0-9]+_(.*)$') AS '\\1'
FROM (PIVOT cleaned ON name USING first(cleaned) GROUP BY rid) wide JOIN elig e USING (rid)
"""

ELECTION_WEIGHTS_SQL = f"""
WITH {SCORED}
SELECT election_code AS election, election_date, eligible, voted, turnout_rate, weight FROM weights
"""

WITH_WEIGHTED_VOTES_SQL = f"""
WITH {SCORED},
named AS (
    SELECT w.kid, c.pos || '_' || w.election_code || '_weighted' AS name, w.weighted
    FROM weighted w JOIN cal c USING (election_code)
)
SELECT v.voter_id, COLUMNS('^[0-9]+_(.*)$') AS '\\1'
FROM (PIVOT named ON name USING first(weighted) GROUP BY kid) wide JOIN voters v USING (kid)
"""

WITH_WEIGHTED_TURNOUT_SQL = f"""
WITH {SCORED}
SELECT voter_id, weighted_turnout FROM final
"""

COHORT_MAX_SQL = f"""
WITH {SCORED}
SELECT effective_reg_date, count(*) AS cohort_size, max(weighted_turnout) AS cohort_max
FROM final GROUP BY effective_reg_date
"""

WITH_NORMALIZED_TURNOUT_SQL = f"""
WITH {SCORED}
SELECT voter_id, effective_reg_date, weighted_turnout, normalized_turnout FROM final
"""

SCORE_VOTER_FILE_DEDUP_SQL = f"""
WITH {SCORED},
named AS (
    SELECT w.kid, 'c' || c.pos || '_' || w.election_code || '_cleaned' AS name, CAST(w.cleaned AS DOUBLE) AS value
    FROM weighted w JOIN cal c USING (election_code)
    UNION ALL
    SELECT w.kid, 'w' || c.pos || '_' || w.election_code || '_weighted' AS name, w.weighted AS value
    FROM weighted w JOIN cal c USING (election_code)
)
SELECT f.voter_id, f.party, f.dob, f.reg_date, f.year_of_birth, f.effective_reg_date,
       COLUMNS('^[cw][0-9]+_(.*)$') AS '\\1', f.weighted_turnout, f.normalized_turnout
FROM final f JOIN (PIVOT named ON name USING first(value) GROUP BY kid) wide USING (kid)
"""

SCORE_ALL_PARTIES_SQL = f"""
WITH {_scored_ctes("voter_file", kept="TRUE")}
SELECT {SCORE_COLUMNS} FROM final
"""

SCORE_MISSING_REG_AS_OF_SQL = f"""
WITH {_scored_ctes("voter_file", missing_reg_as_of=True)}
SELECT {SCORE_COLUMNS} FROM final
"""

SCORE_BY_BIRTH_YEAR_COHORT_SQL = f"""
WITH {SCORED}
SELECT voter_id, year_of_birth, weighted_turnout,
       CASE WHEN max(weighted_turnout) OVER (PARTITION BY year_of_birth) <> 0
            THEN weighted_turnout / max(weighted_turnout) OVER (PARTITION BY year_of_birth) END
           AS normalized_turnout
FROM final
"""

_IMPUTED = f"""{SCORED},
shrink AS (
    SELECT *, coalesce(normalized_turnout, 0.0) AS s, year_of_birth // 10 AS decade FROM final
),
decade_means AS (SELECT decade, avg(s) AS m FROM shrink WHERE n_eligible >= 6 GROUP BY decade),
overall AS (SELECT avg(s) AS m_all FROM shrink WHERE n_eligible >= 6),
imputed AS (
    SELECT x.*,
           CASE WHEN o.m_all IS NULL THEN NULL
                WHEN x.n_eligible >= 6 THEN x.s
                ELSE (x.n_eligible * x.s + (6 - x.n_eligible) * coalesce(d.m, o.m_all)) / 6.0 END
               AS imputed_turnout
    FROM shrink x LEFT JOIN decade_means d USING (decade) CROSS JOIN overall o
)"""

IMPUTE_RECENT_REGISTRANTS_SQL = f"""
WITH {_IMPUTED}
SELECT voter_id, year_of_birth, n_eligible, normalized_turnout, imputed_turnout FROM imputed
"""

SCORE_AND_IMPUTE_SQL = f"""
WITH {_IMPUTED}
SELECT {SCORE_COLUMNS}, n_eligible, imputed_turnout FROM imputed
"""

TOP_COUNTIES_BY_SCORE_SQL = f"""
WITH {SCORED},
per_county AS (
    SELECT county_code, count(*) AS voters, count(normalized_turnout) AS scored,
           avg(normalized_turnout) AS mean_score
    FROM final GROUP BY county_code HAVING count(normalized_turnout) > 0
)
SELECT CAST(row_number() OVER (ORDER BY mean_score DESC, county_code) AS INTEGER) AS rank,
       county_code, voters, scored, mean_score
FROM per_county
QUALIFY rank <= 10
"""

SCORE_RANK_WITHIN_COUNTY_SQL = f"""
WITH {SCORED},
ranked AS (
    SELECT kid,
           count(normalized_turnout) OVER (PARTITION BY county_code) AS n,
           rank() OVER (PARTITION BY county_code ORDER BY normalized_turnout) - 1 AS smaller
    FROM final WHERE normalized_turnout IS NOT NULL
)
SELECT f.voter_id, f.county_code, f.normalized_turnout,
       CASE WHEN r.n = 1 THEN 0.0 ELSE CAST(r.smaller AS DOUBLE) / (r.n - 1) END AS county_percent_rank
FROM final f LEFT JOIN ranked r USING (kid)
"""

TURNOUT_BY_BIRTH_DECADE_SQL = f"""
WITH {SCORED}
SELECT CAST(v.year_of_birth // 10 * 10 AS INTEGER) AS birth_decade, c.election_code AS election,
       count(c.cleaned) AS eligible, coalesce(sum(c.cleaned), 0)::BIGINT AS voted,
       CAST(sum(c.cleaned) AS DOUBLE) / nullif(count(c.cleaned), 0) AS turnout_rate
FROM cleaned c JOIN voters v USING (kid)
GROUP BY ALL
"""

ELECTION_WEIGHTS_BY_PARTY_SQL = f"""
WITH {_scored_ctes("voter_file", kept="TRUE")}
SELECT c.election_code AS election, v.party,
       count(c.cleaned) AS eligible, coalesce(sum(c.cleaned), 0)::BIGINT AS voted,
       CAST(sum(c.cleaned) AS DOUBLE) / nullif(count(c.cleaned), 0) AS turnout_rate
FROM cleaned c JOIN voters v USING (kid)
GROUP BY ALL
"""

COHORT_SUMMARY_SQL = f"""
WITH {SCORED}
SELECT effective_reg_date, count(*) AS voters, max(weighted_turnout) AS cohort_max,
       avg(normalized_turnout) AS mean_score,
       count(*) FILTER (WHERE normalized_turnout = 1.0) AS n_score_one,
       count(*) FILTER (WHERE normalized_turnout IS NULL) AS n_null_score,
       count(*) FILTER (WHERE reg_parsed IS NULL) AS n_unusable_reg
FROM final GROUP BY effective_reg_date
"""

SCORE_DECILES_VS_OUTCOME_SQL = f"""
WITH {SCORED}
SELECT CAST(least(9, floor(10 * f.normalized_turnout)) AS INTEGER) AS score_decile,
       count(*) AS voters, sum(l.voted)::BIGINT AS voted,
       CAST(sum(l.voted) AS DOUBLE) / count(*) AS turnout_rate
FROM final f JOIN turnout_labels l USING (voter_id)
WHERE f.normalized_turnout IS NOT NULL
GROUP BY ALL
"""

COUNTY_PARTY_ROLLUP_SQL = """
WITH d AS (SELECT DISTINCT * FROM voter_file)
SELECT CASE grouping(county_code, party) WHEN 0 THEN 'county_party' WHEN 1 THEN 'county' ELSE 'all' END
           AS grouping_level,
       county_code, party, count(*) AS n_rows,
       count(*) FILTER (WHERE g2022 IN ('Y', 'A')) AS n_voted_g2022
FROM d GROUP BY ROLLUP (county_code, party)
"""

DATA_QUALITY_REPORT_SQL = f"""
WITH {CALENDAR_CTE},
cells AS (
    FROM (SELECT party, dob, reg_date, COLUMNS(* EXCLUDE ({NON_ELECTION_COLUMNS})) FROM voter_file)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
kinds AS (
    SELECT column_name, cell,
           CASE WHEN column_name = 'party' THEN cell NOT IN ('DEM', 'REP', 'UNA', 'LIB', 'GRE', 'CST', 'WFP')
                WHEN column_name IN ('dob', 'reg_date')
                    THEN NOT coalesce(regexp_full_match(cell, {DATE_SHAPE})
                                      AND try_strptime(cell, '%m/%d/%Y') IS NOT NULL, FALSE)
                ELSE cell NOT IN ('Y', 'A', 'N', 'P') END AS bad
    FROM cells
    WHERE column_name IN ('party', 'dob', 'reg_date') OR column_name IN (SELECT election_code FROM cal)
)
SELECT column_name, count(*) AS rows,
       count(*) FILTER (WHERE cell IS NULL) AS n_null,
       count(*) FILTER (WHERE cell = 'null') AS n_null_text,
       count(*) FILTER (WHERE cell IS NOT NULL AND cell <> 'null' AND bad) AS n_invalid
FROM kinds GROUP BY column_name
"""

QUARANTINE_UNUSABLE_REGISTRATION_SQL = f"""
SELECT voter_id, county_code, reg_date,
       CASE WHEN reg_date IS NULL OR reg_date = 'null' THEN 'missing' ELSE 'unparseable' END AS reason
FROM voter_file
WHERE reg_date IS NULL OR reg_date = 'null'
   OR NOT coalesce(regexp_full_match(reg_date, {DATE_SHAPE}) AND try_strptime(reg_date, '%m/%d/%Y') IS NOT NULL,
                   FALSE)
"""

UNKNOWN_VOTE_CODES_SQL = f"""
WITH {CALENDAR_CTE},
cells AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE ({NON_ELECTION_COLUMNS})) FROM voter_file)
    ON COLUMNS(*) INTO NAME election VALUE cell_value
)
SELECT election, cell_value, count(*) AS n_rows
FROM cells
WHERE election IN (SELECT election_code FROM cal) AND cell_value NOT IN ('Y', 'A', 'N', 'P', 'null')
GROUP BY ALL
"""

HISTORY_BEFORE_REGISTRATION_SQL = f"""
WITH {SCORED}
SELECT voter_id, reg_date, reg_parsed, effective_reg_date,
       CAST(date_diff('day', effective_reg_date, reg_parsed) AS INTEGER) AS days_gap
FROM voters
WHERE reg_parsed IS NOT NULL AND effective_reg_date < reg_parsed
"""

# Ballot-record feed ------------------------------------------------------------------

DEDUPE_VOTE_HISTORY_SQL = "SELECT DISTINCT * FROM vote_history"

FINAL_VOTE_RECORD_SQL = f"""
WITH d AS (SELECT DISTINCT *, {COUNTED} AS counted FROM vote_history)
SELECT voter_id, election_code, record_id, ballot_status, vote_method, recorded_at, counted
FROM d
QUALIFY row_number() OVER (PARTITION BY voter_id, election_code
                           ORDER BY counted DESC, recorded_at DESC, record_id DESC) = 1
"""

_FEED_HISTORY = f"""{CALENDAR_CTE},
levels AS (
    SELECT voter_id, election_code, max(CASE WHEN vote_method = 'ABSENTEE' THEN 2 ELSE 1 END) AS level
    FROM vote_history
    WHERE {COUNTED} AND election_code IN (SELECT election_code FROM cal)
    GROUP BY ALL
),
feed_cells AS (
    SELECT voter_id, election_code, CASE level WHEN 2 THEN 'A' ELSE 'Y' END AS cell FROM levels
)"""

BUILD_HISTORY_FROM_FEED_SQL = f"""
WITH {_FEED_HISTORY},
named AS (SELECT f.voter_id, c.pos || '_' || f.election_code AS name, f.cell FROM feed_cells f JOIN cal c USING (election_code))
SELECT voter_id, COLUMNS('^[0-9]+_(.*)$') AS '\\1'
FROM (PIVOT named ON name USING first(cell) GROUP BY voter_id)
"""

RECONCILE_HISTORY_WITH_FILE_SQL = f"""
WITH {CALENDAR_CTE},
cells AS (
    FROM (SELECT voter_id, COLUMNS(* EXCLUDE ({NON_ELECTION_COLUMNS})) FROM voter_file)
    UNPIVOT INCLUDE NULLS (cell FOR election_code IN (COLUMNS(* EXCLUDE (voter_id))))
),
file_side AS (
    SELECT voter_id, election_code, coalesce(bool_or(cell IN ('Y', 'A')), FALSE) AS file_voted
    FROM cells WHERE election_code IN (SELECT election_code FROM cal) GROUP BY ALL
),
feed_side AS (
    SELECT DISTINCT voter_id, election_code FROM vote_history WHERE {COUNTED}
)
SELECT f.voter_id, f.election_code, f.file_voted, h.voter_id IS NOT NULL AS feed_voted
FROM file_side f LEFT JOIN feed_side h USING (voter_id, election_code)
WHERE f.file_voted <> (h.voter_id IS NOT NULL)
"""

HISTORY_VOTERS_MISSING_FROM_FILE_SQL = """
SELECT voter_id, count(DISTINCT record_id) AS n_records, count(DISTINCT election_code) AS n_elections,
       max(recorded_at) AS last_recorded_at
FROM vote_history
WHERE voter_id NOT IN (SELECT voter_id FROM voter_file)
GROUP BY voter_id
"""

TURNOUT_BY_COUNTY_ELECTION_SQL = f"""
SELECT election_code, county_code, count(DISTINCT voter_id) AS voters,
       count(DISTINCT voter_id) FILTER (WHERE vote_method = 'ABSENTEE') AS absentee_voters,
       count(DISTINCT record_id) AS records
FROM vote_history WHERE {COUNTED}
GROUP BY ALL
"""

LATE_HISTORY_RECORDS_SQL = f"""
WITH {CALENDAR_CTE}
SELECT DISTINCT h.record_id, h.voter_id, h.election_code, h.recorded_at,
       CAST(floor(epoch(h.recorded_at - CAST(c.election_date AS TIMESTAMP)) / 86400) AS INTEGER) AS days_late
FROM vote_history h JOIN cal c USING (election_code)
WHERE h.recorded_at >= CAST(c.election_date AS TIMESTAMP) + INTERVAL 31 DAY
"""

EARLY_VOTE_CUMULATIVE_SQL = f"""
WITH {CALENDAR_CTE},
daily AS (
    SELECT h.election_code, CAST(h.recorded_at AS DATE) AS record_date, count(DISTINCT h.record_id) AS n_records
    FROM vote_history h JOIN cal c USING (election_code)
    WHERE h.{COUNTED} AND CAST(h.recorded_at AS DATE) <= c.election_date
    GROUP BY ALL
)
SELECT election_code, record_date, n_records,
       CAST(sum(n_records) OVER (PARTITION BY election_code ORDER BY record_date) AS BIGINT) AS cumulative_records
FROM daily
"""

MULTIPLE_COUNTED_BALLOTS_SQL = f"""
SELECT voter_id, election_code, count(DISTINCT record_id) AS n_counted,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM vote_history WHERE {COUNTED}
GROUP BY ALL HAVING count(DISTINCT record_id) >= 2
"""

VOTE_METHOD_MIX_BY_ELECTION_SQL = f"""
WITH final_records AS ({FINAL_VOTE_RECORD_SQL}),
per_method AS (
    SELECT election_code, vote_method, count(*) AS voters FROM final_records WHERE counted GROUP BY ALL
)
SELECT election_code, vote_method, voters,
       CAST(voters AS DOUBLE) / sum(voters) OVER (PARTITION BY election_code) AS share
FROM per_method
"""

_FEED_K = """k AS MATERIALIZED (
    SELECT row_number() OVER () AS kid, *
    FROM (
        SELECT voter_id, party, dob, reg_date, count(*) AS n_copies, min(county_code) AS county_code
        FROM src GROUP BY ALL
    )
)"""
_FEED_CELLS = """cells AS (
    SELECT k.kid, cal.election_code, fc.cell
    FROM k CROSS JOIN cal LEFT JOIN feed_cells fc ON fc.voter_id = k.voter_id AND fc.election_code = cal.election_code
)"""

# With history from the feed, a voter's cells depend only on the voter id, so the
# distinct kept rows are the distinct (voter_id, party, dob, reg_date).
SCORE_FROM_HISTORY_FEED_SQL = f"""
WITH {_FEED_HISTORY},
{_scored_ctes("voter_file", calendar=False, k_cte=_FEED_K, cells_cte=_FEED_CELLS)}
SELECT {SCORE_COLUMNS} FROM final
"""

# Registration change feed ----------------------------------------------------------

_CHANGE_COLUMNS = ("party", "dob", "reg_date", "county_code", "precinct", "status", "res_address")


def _applied_ctes() -> str:
    """CTEs ending in ``applied``: the voter file with the change feed merged in.

    Each voter's changes are folded with windows: the segment after the last REMOVE,
    the first NEW in it, and each column's last non-null value.
    """
    last_any = ",\n           ".join(
        f"last({c} ORDER BY changed_at, change_id) FILTER (WHERE {c} IS NOT NULL) AS all_{c},\n"
        f"           last({c} ORDER BY changed_at, change_id) FILTER (WHERE {c} IS NOT NULL AND after_new AND seg = n_removes) AS new_{c}"
        for c in _CHANGE_COLUMNS
    )
    overlay = ", ".join(
        f"coalesce(s.all_{c}, v.{c}) AS {c}" if c in _CHANGE_COLUMNS else f"v.{c}"
        for c in (
            "voter_id", "county_code", "precinct", "party", "dob", "reg_date", "status", "last_name",
            "first_name", "middle_name", "gender", "res_address", "mail_address",
        )
    )
    created = ", ".join(
        f"s.new_{c} AS {c}" if c in _CHANGE_COLUMNS else f"NULL AS {c}"
        for c in (
            "county_code", "precinct", "party", "dob", "reg_date", "status", "last_name",
            "first_name", "middle_name", "gender", "res_address", "mail_address",
        )
    )
    return f"""ch AS (SELECT DISTINCT * FROM registration_changes),
ordered AS (
    SELECT *,
           sum(CASE WHEN change_type = 'REMOVE' THEN 1 ELSE 0 END)
               OVER (PARTITION BY voter_id ORDER BY changed_at, change_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg,
           sum(CASE WHEN change_type = 'REMOVE' THEN 1 ELSE 0 END) OVER (PARTITION BY voter_id) AS n_removes
    FROM ch
),
tail AS (
    SELECT *,
           bool_or(change_type = 'NEW') OVER (PARTITION BY voter_id, seg ORDER BY changed_at, change_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after_new
    FROM ordered
),
summary AS (
    SELECT voter_id, max(n_removes) AS n_removes,
           bool_or(after_new) FILTER (WHERE seg = n_removes) AS has_new,
           {last_any}
    FROM tail
    GROUP BY voter_id
),
file_ids AS (SELECT DISTINCT voter_id FROM voter_file),
kept_rows AS (
    SELECT {overlay}, COLUMNS(v.* EXCLUDE ({NON_ELECTION_COLUMNS}))
    FROM voter_file v LEFT JOIN summary s USING (voter_id)
    WHERE coalesce(s.n_removes, 0) = 0
),
created_rows AS (
    SELECT s.voter_id, {created}
    FROM summary s LEFT JOIN file_ids f USING (voter_id)
    WHERE coalesce(s.has_new, FALSE) AND (s.n_removes > 0 OR f.voter_id IS NULL)
),
applied AS (
    SELECT DISTINCT * FROM (
        SELECT * FROM kept_rows
        UNION ALL BY NAME
        SELECT * FROM created_rows
    )
)"""


APPLIED = _applied_ctes()

APPLY_REGISTRATION_CHANGES_SQL = f"""
WITH {APPLIED}
SELECT * FROM applied
"""

PARTY_SWITCHERS_SQL = f"""
WITH {APPLIED},
old AS (SELECT voter_id, min(party) AS old_party FROM voter_file GROUP BY voter_id),
new AS (SELECT voter_id, min(party) AS new_party FROM applied GROUP BY voter_id)
SELECT voter_id, old_party, new_party
FROM old JOIN new USING (voter_id)
WHERE old_party IS DISTINCT FROM new_party
"""

NEW_REGISTRATIONS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', changed_at) AS DATE) AS month, county_code, count(DISTINCT voter_id) AS new_voters
FROM registration_changes WHERE change_type = 'NEW'
GROUP BY ALL
"""

SCORE_CURRENT_REGISTRATIONS_SQL = f"""
WITH {APPLIED},
{_scored_ctes("applied")}
SELECT {SCORE_COLUMNS} FROM final
"""

STREAM_TURNOUT_COUNTS_SQL = f"""
WITH {CALENDAR_CTE}
SELECT h.election_code, h.county_code, count(DISTINCT h.voter_id) AS voters, count(DISTINCT h.record_id) AS records
FROM vote_history h JOIN cal c USING (election_code)
WHERE h.{COUNTED} AND h.recorded_at < CAST(c.election_date AS TIMESTAMP) + INTERVAL 31 DAY
GROUP BY ALL
"""

REFERENCE_SQL = {
    "load_voter_file": LOAD_VOTER_FILE_SQL,
    "filter_parties": FILTER_PARTIES_SQL,
    "audit_row_counts": AUDIT_ROW_COUNTS_SQL,
    "prepare_voters": PREPARE_VOTERS_SQL,
    "find_duplicates": FIND_DUPLICATES_SQL,
    "find_duplicate_voter_ids": FIND_DUPLICATE_VOTER_IDS_SQL,
    "with_year_of_birth": WITH_YEAR_OF_BIRTH_SQL,
    "with_effective_reg_date": WITH_EFFECTIVE_REG_DATE_SQL,
    "with_eligibility_date": WITH_ELIGIBILITY_DATE_SQL,
    "with_cleaned_votes": WITH_CLEANED_VOTES_SQL,
    "election_weights": ELECTION_WEIGHTS_SQL,
    "with_weighted_votes": WITH_WEIGHTED_VOTES_SQL,
    "with_weighted_turnout": WITH_WEIGHTED_TURNOUT_SQL,
    "cohort_max": COHORT_MAX_SQL,
    "with_normalized_turnout": WITH_NORMALIZED_TURNOUT_SQL,
    "score_voter_file_dedup": SCORE_VOTER_FILE_DEDUP_SQL,
    "score_all_parties": SCORE_ALL_PARTIES_SQL,
    "score_missing_reg_as_of": SCORE_MISSING_REG_AS_OF_SQL,
    "score_by_birth_year_cohort": SCORE_BY_BIRTH_YEAR_COHORT_SQL,
    "impute_recent_registrants": IMPUTE_RECENT_REGISTRANTS_SQL,
    "score_and_impute": SCORE_AND_IMPUTE_SQL,
    "top_counties_by_score": TOP_COUNTIES_BY_SCORE_SQL,
    "score_rank_within_county": SCORE_RANK_WITHIN_COUNTY_SQL,
    "turnout_by_birth_decade": TURNOUT_BY_BIRTH_DECADE_SQL,
    "election_weights_by_party": ELECTION_WEIGHTS_BY_PARTY_SQL,
    "cohort_summary": COHORT_SUMMARY_SQL,
    "score_deciles_vs_outcome": SCORE_DECILES_VS_OUTCOME_SQL,
    "county_party_rollup": COUNTY_PARTY_ROLLUP_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
    "quarantine_unusable_registration": QUARANTINE_UNUSABLE_REGISTRATION_SQL,
    "unknown_vote_codes": UNKNOWN_VOTE_CODES_SQL,
    "history_before_registration": HISTORY_BEFORE_REGISTRATION_SQL,
    "dedupe_vote_history": DEDUPE_VOTE_HISTORY_SQL,
    "final_vote_record": FINAL_VOTE_RECORD_SQL,
    "build_history_from_feed": BUILD_HISTORY_FROM_FEED_SQL,
    "reconcile_history_with_file": RECONCILE_HISTORY_WITH_FILE_SQL,
    "history_voters_missing_from_file": HISTORY_VOTERS_MISSING_FROM_FILE_SQL,
    "turnout_by_county_election": TURNOUT_BY_COUNTY_ELECTION_SQL,
    "late_history_records": LATE_HISTORY_RECORDS_SQL,
    "early_vote_cumulative": EARLY_VOTE_CUMULATIVE_SQL,
    "multiple_counted_ballots": MULTIPLE_COUNTED_BALLOTS_SQL,
    "vote_method_mix_by_election": VOTE_METHOD_MIX_BY_ELECTION_SQL,
    "score_from_history_feed": SCORE_FROM_HISTORY_FEED_SQL,
    "apply_registration_changes": APPLY_REGISTRATION_CHANGES_SQL,
    "party_switchers": PARTY_SWITCHERS_SQL,
    "new_registrations_by_month": NEW_REGISTRATIONS_BY_MONTH_SQL,
    "score_current_registrations": SCORE_CURRENT_REGISTRATIONS_SQL,
    "stream_vote_history_dedup": DEDUPE_VOTE_HISTORY_SQL,
    "stream_turnout_counts": STREAM_TURNOUT_COUNTS_SQL,
    "stream_registration_upserts": APPLY_REGISTRATION_CHANGES_SQL,
}
