-- DuckDB forms of the exact rounding and cleaning helpers, for reference queries.
CREATE OR REPLACE TEMP MACRO ww_rem(n, d) AS (((n) % (d)) + (d)) % (d);
CREATE OR REPLACE TEMP MACRO ww_round_even(n, d) AS
    ((n) - ww_rem(n, d)) // (d)
    + CASE WHEN 2 * ww_rem(n, d) > (d) THEN 1
           WHEN 2 * ww_rem(n, d) = (d) THEN (((((n) - ww_rem(n, d)) // (d)) % 2) + 2) % 2
           ELSE 0 END;
CREATE OR REPLACE TEMP MACRO ww_round_away(n, d) AS
    CASE WHEN (n) < 0 THEN -1 ELSE 1 END
    * (abs(n) // (d) + CASE WHEN 2 * (abs(n) % (d)) >= (d) THEN 1 ELSE 0 END);
CREATE OR REPLACE TEMP MACRO ww_pct_even(a, b) AS
    CASE WHEN (b) > 0 THEN CAST(ww_round_even(CAST(a AS HUGEINT) * 10000, CAST(b AS HUGEINT)) AS DOUBLE) / 100 END;
CREATE OR REPLACE TEMP MACRO ww_pct_away(a, b) AS
    CASE WHEN (b) > 0 THEN CAST(ww_round_away(CAST(a AS HUGEINT) * 10000, CAST(b AS HUGEINT)) AS DOUBLE) / 100 END;
CREATE OR REPLACE TEMP MACRO ww_gap_away(a, b) AS
    CASE WHEN (b) > 0 THEN CAST(ww_round_away(CAST(b AS HUGEINT) * 9200 - CAST(a AS HUGEINT) * 10000,
                                              CAST(b AS HUGEINT)) AS DOUBLE) / 100 END;
CREATE OR REPLACE TEMP MACRO ww_diff2(a, b) AS
    CAST(CAST(round((a) * 100) AS BIGINT) - CAST(round((b) * 100) AS BIGINT) AS DOUBLE) / 100;
CREATE OR REPLACE TEMP MACRO ww_trim(x) AS regexp_replace(x, '^\s+|\s+$', '', 'g');
CREATE OR REPLACE TEMP MACRO ww_count_text(x) AS ww_trim(replace(x, '*', '0'));
CREATE OR REPLACE TEMP MACRO ww_is_number(x) AS
    coalesce(regexp_full_match(ww_count_text(x), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false);
CREATE OR REPLACE TEMP MACRO ww_count(x) AS
    coalesce(CASE WHEN ww_is_number(x)
                  THEN TRY_CAST(trunc(TRY_CAST(ww_count_text(x) AS DOUBLE)) AS BIGINT) END, 0);
CREATE OR REPLACE TEMP MACRO ww_period(x) AS
    CAST(try_strptime(ww_trim(x), ['%B %Y', '%b %Y', '%d/%m/%Y', '%Y-%m-%d', '%Y-%m', '%d %B %Y']) AS DATE);
CREATE OR REPLACE TEMP MACRO ww_pscore(w, n_less, n_equal, n_total) AS
    CAST(ww_round_even(CAST(w AS HUGEINT) * 100 * (2 * (n_less) + (n_equal) + 1), CAST(2 * (n_total) AS HUGEINT)) AS DOUBLE) / 100;
CREATE OR REPLACE TEMP MACRO ww_h(x) AS CAST(round((x) * 100) AS BIGINT);
