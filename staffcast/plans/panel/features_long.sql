-- uses: build_panel
SELECT *
FROM build_panel
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    COLUMNS(* EXCLUDE (dept, post_pd, target, target_30, target_60, target_90))))
