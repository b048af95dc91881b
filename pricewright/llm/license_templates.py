"""Phrases and templates used to detect common licenses."""

# Maps phrases that explicitly name a license to its label.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Maps public license names and excerpts from their standard notices to license labels.
LICENSE_TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "All rights reserved": "all-rights-reserved",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met": "bsd",
    "Creative Commons Attribution 4.0": "cc-by",
    "CC BY 4.0": "cc-by",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC BY-SA": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "GNU General Public License": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted": "isc",
    "GNU Lesser General Public License": "lgpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
