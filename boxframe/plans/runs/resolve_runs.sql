WITH docs AS (SELECT DISTINCT event_id, if(json_valid(payload), payload, NULL)::JSON AS doc FROM run_events),
named AS (
    SELECT
        event_id,
        json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
        [
            json_extract_string(doc, path)
            FOR path IN [
                '$.training_job_name', '$.TrainingJobName', '$.training_job.TrainingJobName', '$.detail.TrainingJobName'
            ]
            IF json_type(doc, path) = 'VARCHAR' AND json_extract_string(doc, path) != ''
        ][1] AS run_id,
        [
            json_extract_string(doc, path)
            FOR path IN ['$.model_artifact_s3_uri', '$.ModelArtifactS3Uri']
            IF json_type(doc, path) = 'VARCHAR' AND json_extract_string(doc, path) != ''
        ][1] AS named_uri
    FROM docs
),
located AS (
    SELECT
        named.*,
        CASE WHEN run_id IS NOT NULL THEN coalesce(
            named_uri, nullif(artifact_uri, ''), 's3://model-store/training-output/' || run_id || '/output/model.tar.gz'
        ) END AS uri,
        regexp_matches(uri, '^s3://[^/]+/') AS is_valid
    FROM named
    LEFT JOIN training_runs USING (run_id)
)
SELECT
    event_id,
    run_id,
    uri AS artifact_uri,
    if(is_valid, split_part(uri, '/', 3), NULL) AS bucket,
    if(is_valid, regexp_replace(uri, '^s3://[^/]+/+', ''), NULL) AS object_key,
    CASE
        WHEN NOT is_object THEN 'bad_event'
        WHEN run_id IS NULL THEN 'no_run_name'
        WHEN NOT is_valid THEN 'bad_uri'
    END AS error
FROM located
