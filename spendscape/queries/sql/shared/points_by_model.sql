-- uses: model_labels
-- named: labelled_points
SELECT * FROM model_labels
