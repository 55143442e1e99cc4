-- Every response, with its body where that is valid JSON.
SELECT * EXCLUDE (body), if(json_valid(body), body, NULL)::JSON AS document
FROM registry_responses
