"""DataFrame -> DataFrame operators over transactions and exported scores."""
