SELECT * FROM target_dictionary
