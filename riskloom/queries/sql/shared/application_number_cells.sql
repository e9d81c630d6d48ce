-- One row per application and numeric column, with NaN as NULL.
WITH numbers AS (
    SELECT * EXCLUDE (
        file_pos, name_contract_type, flag_own_car, name_income_type, name_education_type,
        name_family_status, name_housing_type, occupation_type, organization_type
    )
    FROM {{stacked_applications}}
), listed AS (
    SELECT split, row_pos, sk_id_curr, target,
        [unpack(alias(COLUMNS(* EXCLUDE (split, row_pos, sk_id_curr, target))))] AS names,
        [unpack(COLUMNS(* EXCLUDE (split, row_pos, sk_id_curr, target))::DOUBLE)] AS cells
    FROM numbers
)
SELECT split, row_pos, sk_id_curr, target,
    generate_subscripts(names, 1) - 1 AS place,
    unnest(names) AS feature,
    nullif(unnest(cells), 'NaN') AS value
FROM listed
