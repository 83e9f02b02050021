-- Each snapshot record once, with what its file name and its date parts say.
SELECT * EXCLUDE (stem, named_month),
       CASE WHEN regexp_full_match(stem, '[A-Za-z]+_generator[0-9]{4}') AND year(named_month) BETWEEN 1900 AND 2100
            THEN named_month::DATE END AS report_date,
       CASE WHEN regexp_matches(file, '_op(_pr)?$') THEN 'operating'
            WHEN regexp_matches(file, '_planned(_pr)?$') THEN 'planned'
            WHEN ends_with(file, '_cancel') THEN 'canceled'
            WHEN regexp_matches(file, '_retired(_pr)?$') THEN 'retired'
            ELSE 'unknown' END AS stage,
       nameplate_capacity_mw AS capacity_mw,
       make_date(@valid_year(operating_year), @valid_month(operating_month), 1) AS online_on,
       make_date(@valid_year(planned_operation_year), @valid_month(planned_operation_month), 1) AS planned_on,
       make_date(@valid_year(planned_retirement_year), @valid_month(planned_retirement_month), 1) AS retire_on
FROM (
    SELECT DISTINCT *, split_part(string_split(file, '/')[-1], '.', 1) AS stem,
           try_strptime(stem, ['%B_generator%Y', '%b_generator%Y']) AS named_month
    FROM generator_snapshots
)
