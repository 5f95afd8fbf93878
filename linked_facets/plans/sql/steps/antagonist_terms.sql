SELECT unnest(['potent', 'oral', 'receptor', 'antagonist']) AS term
