WITH {provider_versions}
SELECT * FROM provider_history
