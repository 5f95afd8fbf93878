SELECT unnest(['selective', 'kinase', 'inhibitor']) AS term
