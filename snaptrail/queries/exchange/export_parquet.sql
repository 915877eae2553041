SELECT * FROM dataset_history
