-- Cases with each reaction, by exposure to phenytoin; a case counts by its latest report.
WITH l AS (
  SELECT archive, member, line_no, string_split(regexp_replace(line, '\r$', ''), '$') AS parts, lower(member) AS name
  FROM ae_archive_lines WHERE contains(lower(member), 'txt')
), h AS (SELECT archive, member, parts AS header FROM l WHERE line_no = 1),
r AS (
  SELECT name, TRY_CAST(parts[list_position(header, 'primaryid')] AS BIGINT) AS primaryid,
         TRY_CAST(parts[list_position(header, 'caseid')] AS BIGINT) AS caseid,
         parts[list_position(header, 'prod_ai')] AS prod_ai, nullif(parts[list_position(header, 'pt')], '') AS pt
  FROM l JOIN h USING (archive, member) WHERE line_no > 1 AND len(parts) = len(header)
), drug AS (SELECT * FROM r WHERE contains(name, 'drug') AND primaryid IS NOT NULL AND caseid IS NOT NULL),
latest AS (SELECT caseid, max(primaryid) AS primaryid FROM drug GROUP BY caseid),
cases AS (
  SELECT caseid, primaryid, coalesce(bool_or(contains(lower(prod_ai), 'phenytoin')), false) AS exposed
  FROM drug JOIN latest USING (caseid, primaryid) GROUP BY ALL
), seen AS (
  SELECT DISTINCT caseid, exposed, upper(trim(pt)) AS reaction FROM r JOIN cases USING (caseid, primaryid)
  WHERE contains(name, 'reac') AND pt IS NOT NULL
), n AS (
  SELECT count(DISTINCT caseid) FILTER (WHERE exposed) AS e, count(DISTINCT caseid) FILTER (WHERE NOT exposed) AS u FROM seen
), g AS (
  SELECT reaction, count(*) FILTER (WHERE exposed) AS a, count(*) FILTER (WHERE NOT exposed) AS b FROM seen GROUP BY reaction
)
SELECT reaction, a::BIGINT AS a, b::BIGINT AS b, (e - a)::BIGINT AS c, (u - b)::BIGINT AS d,
       (a / nullif(e, 0)) / nullif(b / nullif(u, 0), 0) AS prr, (a * (u - b)) / nullif(b * (e - a), 0) AS ror
FROM g, n
