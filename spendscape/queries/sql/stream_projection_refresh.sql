-- uses: snapshot_values principal_axes
SELECT * FROM feature_scales JOIN principal_axes USING (feature)
