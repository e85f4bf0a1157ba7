"""Default phrases and notice templates for license detection."""

# Phrases matched as exact word sequences anywhere in a text, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard short and long notices for common licenses, mapped to their labels.
TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "All rights reserved": "reserved",
    "Apache License, Version 2.0": "apache-2.0",
    "Licensed under the Apache License": "apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met""": "bsd",
    "SPDX-License-Identifier: BSD": "bsd",
    "Licensed under CC BY": "cc-by",
    "Creative Commons Attribution": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "GNU General Public License": "gpl",
    """This program is free software: you can redistribute it and/or modify it under the terms of
    the GNU General Public License as published by the Free Software Foundation""": "gpl",
    "SPDX-License-Identifier: GPL": "gpl",
    "GNU Lesser General Public License": "lgpl",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted""": "isc",
    "under the MIT License": "mit",
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction""": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
