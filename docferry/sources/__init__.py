"""Storage backends for collections: folders of data files, or databases accessed through a Spark connector."""
