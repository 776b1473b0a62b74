-- Every archive member with its line count and whether it is the drug file.
SELECT archive, member, count(*)::BIGINT AS n_lines, contains(lower(member), 'drug') AND contains(lower(member), 'txt') AS is_drug_member
FROM ae_archive_lines GROUP BY archive, member
