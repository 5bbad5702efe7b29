-- uses: response_elements
SELECT request_id, pos, coalesce(name, 'Unknown') AS class_name, confidence FROM response_elements
