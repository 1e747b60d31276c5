SELECT dr_no, code_no, code,
  (SELECT min(description) FROM codebook WHERE codebook.code = listed.code) AS description
FROM (
  SELECT dr_no, generate_subscripts(codes, 1)::INT AS code_no, unnest(codes) AS code FROM reports
) listed
