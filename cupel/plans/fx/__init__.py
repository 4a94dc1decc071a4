"""Exchange rates against the US dollar and derived cross rates in Argentine pesos."""
