"""DuckDB reference SQL used to test the election queries that need no HTML parsing."""

STATE_PAGE_URLS = """
SELECT s.state_name, s.url, count(DISTINCT p.url) AS n_pages
FROM (SELECT DISTINCT state_name,
             'https://results.example/2020-elections/' || replace(state_name, ' ', '-') || '-president-results' AS url
      FROM county_vertices) s
LEFT JOIN result_pages p ON split_part(p.url, '?', 1) = s.url
GROUP BY ALL
"""

ELECTION_UNNAMED_CODES = """
SELECT fips_code, count(*) AS n_rows, sum(total_2016)::BIGINT AS votes
FROM prior_results
WHERE (regexp_full_match(fips_code, ' *[0-9]+ *')
       AND ltrim(trim(fips_code), '0') IN (SELECT ltrim(trim(fips), '0') FROM county_codes)) IS NOT TRUE
GROUP BY fips_code
"""
