-- uses: holder_values principal_axes
SELECT feature, std_dev, load_1, load_2 FROM feature_scales JOIN principal_axes USING (feature)
